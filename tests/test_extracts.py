"""CSV extract parsing on made-up delivery lines covering each kind of fault."""

import datetime as dt

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
# Made-up sales lines for the test: good, CRLF, empty fields, quoted comma,
# short row, text in numbers, overflow, over-long text and blank lines.
LINES = [
    (1, HEADER + "\r"),
    (2, "SO1,BK-1,10,20200101,20200105,20200110,50,2,25\r"),
    (3, "SO2, BK-2 ,,,,,,,\r"),
    (4, '"SO3,x",BK-3,10,20200101,20200105,20200110,50,2,25'),
    (5, "SO4,BK-4,10,20200101"),
    (6, "SO5,BK-5,n.a.,20200101,20200105,20200110,50,2,25"),
    (7, "SO6,BK-6,10,20200101,20200105,20200110,1e3,2,25"),
    (8, "SO7,BK-7,10,20200101,20200105,20200110,2147483648,2,25"),
    (9, "SO8," + "X" * 51 + ",10,20200101,20200105,20200110,50,2,25"),
    (10, ""),
    (11, "\r"),
    (12, "SO9,BK-9,-9223372036854775808,-1,0,0,-5,0,-1"),
]


def test_csv_files_load_into_bronze(spark, tmp_path):
    import tempfile

    from strata.plans import warehouse as W
    from strata.schemas import BRONZE, FILE_NAMES
    from strata.sources.warehouse import Warehouse

    # Made-up delivery: every file with a header (one with a byte order mark),
    # CRLF endings and one malformed line in the sales file.
    rows = {
        "crm_cust_info": ["1,CU1,Ann,Lee,S,F,2020-01-02", "2,CU2,Bo,Li,M,M,"],
        "crm_prd_info": ["7,AC-HE-HL-1,Helmet,12,S,2020-01-01 00:00:00,"],
        "crm_sales_details": ["SO1,HL-1,1,20200101,20200105,20200110,24,2,12",
                              "SO2,HL-1,1,20200101"],
        "erp_cust_az12": ["NASCU1,1980-05-05,F"],
        "erp_loc_a101": ["CU-1,DE"],
        "erp_px_cat_g1v2": ["AC_HE,Accessories,Helmets,Yes"],
    }
    folder = tmp_path / "delivery"
    folder.mkdir()
    for table, lines in rows.items():
        header = ",".join(BRONZE[table].fieldNames())
        bom = "﻿" if table == "erp_cust_az12" else ""
        (folder / FILE_NAMES[table]).write_text(
            bom + header + "\r\n" + "\r\n".join(lines) + "\r\n", newline="")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="strata-wh-"))
    entries = {e.table_name: e for e in W.load_bronze_from_files(wh, str(folder), max_errors=1)}
    assert entries["crm_sales_details"].rows_read == 2
    assert entries["crm_sales_details"].rows_rejected == 1
    assert entries["crm_cust_info"].rows_written == 2
    sales = wh.read("bronze", "crm_sales_details").collect()
    assert [(r["sls_ord_num"], r["sls_price"]) for r in sales] == [("SO1", 12)]
    assert wh.read("bronze", "erp_cust_az12").first()["cid"] == "NASCU1"
