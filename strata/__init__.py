"""strata: a Spark-native retail sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer and integrated into a gold star schema (two dimensions and a
sales fact), with data-quality checks and sales reports on top. Every
operator is a DataFrame-to-DataFrame function built from Spark's own
relational operators, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
