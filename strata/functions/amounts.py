"""Sales amount and price repair rules. Both read the raw amount and price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """quantity × |price| as a 64-bit number; NULL when either is NULL."""
    return _col(qty).cast("long") * F.abs(_col(price).cast("long"))


def repair_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Use quantity × |price| when the amount is NULL, not positive or inconsistent.

    A product outside the 32-bit range gives NULL.
    """
    amount = _col(amount)
    e = expected_amount(qty, price)
    return (F.when(amount.isNull() | (amount <= 0) | (amount != e), e)
            .otherwise(amount).try_cast("int"))


def repair_price(amount: str | Column, qty: str | Column, price: str | Column,
                 trigger: str = "amount") -> Column:
    """Derive the unit price as amount ÷ quantity, truncated toward zero.

    ``trigger="amount"`` (the default) derives it when the price is NULL or the
    raw amount is not positive; ``trigger="price"`` when the price is NULL or
    not positive. Zero or NULL quantity gives NULL, and so
    does a price outside the 32-bit range.
    """
    amount, qty, price = _col(amount), _col(qty), _col(price)
    if trigger == "amount":
        needs = price.isNull() | (amount <= 0)
    elif trigger == "price":
        needs = price.isNull() | (price <= 0)
    else:
        raise ValueError(f"unknown price trigger {trigger!r}")
    return F.when(needs, _truncated_div(amount, qty)).otherwise(price).try_cast("int")


def _truncated_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL.

    32-bit operands divide exactly in double precision, so the cast truncates correctly.
    """
    return F.when(b != 0, F.try_divide(a.cast("double"), b.cast("double")).cast("long"))
