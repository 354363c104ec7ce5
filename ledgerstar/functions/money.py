"""Exact decimal arithmetic on amounts.

Spark multiplies two decimal(22,6) into decimal(38,6) with an intermediate
rounding; narrowing the operands first keeps a product exact before the single
half-up rounding to 6 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(a: Column, b: Column) -> Column:
    """a * b, computed exactly and rounded half-up to 6 places once.

    The result is decimal(38,6); a product beyond its range is NULL rather than
    an error.
    """
    return F.try_multiply(a.cast("decimal(22,6)"), b.cast("decimal(22,6)")).cast("decimal(38,6)")


def exact_sum(c: Column | str) -> Column:
    """Exact sum as decimal(38,6); NULLs ignored, NULL when all are NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,6)")).cast("decimal(38,6)")


def zero_sum(c: Column | str) -> Column:
    """Exact sum as decimal(38,6), 0 when there is nothing to add."""
    return F.coalesce(exact_sum(c), F.lit(0).cast("decimal(38,6)"))


def base_quantity_parts() -> tuple[Column, Column]:
    """quantity * unit_ratio (NULL: 1) of a line in two parts that can be summed exactly.

    A product has up to 12 places and 32 digits before them, more than a decimal holds.
    So the quantity's whole part and fraction are multiplied on their own.
    """
    ratio = F.coalesce(F.col("unit_ratio"), F.lit(1).cast("decimal(22,6)"))
    whole = F.floor("quantity").cast("decimal(17,0)")
    return whole * ratio, (F.col("quantity") - whole).cast("decimal(7,6)") * ratio


def rounded_total(whole: str, fraction: str) -> Column:
    """The sum of both, half-up to 6 places once; beyond 25 digits the fraction is rounded first."""
    exact = F.col(whole).try_cast("decimal(37,12)") + F.col(fraction).try_cast("decimal(37,12)")
    return F.coalesce(F.round(exact, 6).cast("decimal(38,6)"),
                      (F.col(whole) + F.round(fraction, 6)).cast("decimal(38,6)"))


def discount_rate(gross: Column, net: Column) -> Column:
    """1 - net / gross, half-up to 6 places; NULL when either is NULL or gross is 0."""
    # decimal(22,6) / decimal(22,6) keeps 16 places, so the one rounding below
    # is the only one that matters.
    ratio = F.try_divide(net.cast("decimal(22,6)"), gross.cast("decimal(22,6)"))
    return F.when(gross != 0, F.round(F.lit(1) - ratio, 6)).cast("decimal(38,6)")


def outstanding_for_status(status: Column, total: Column, partial_share: str = "0.35") -> Column:
    """Amount still owed: 0 when PAID, total * share (half-up, 6 places) when
    PARTIAL, otherwise (any other or NULL status) the total."""
    return (
        F.when(status == "PAID", F.lit(0).cast("decimal(22,6)"))
        .when(status == "PARTIAL",
              F.round(total.cast("decimal(22,6)") * F.lit(partial_share).cast("decimal(3,2)"), 6))
        .otherwise(total)
        .cast("decimal(22,6)")
    )


def line_pricing(quantity: Column, price: Column, discount: Column) -> tuple[Column, Column]:
    """(gross, net) of a line: gross = quantity * price and net = gross * (1 -
    discount), each computed exactly from the inputs and rounded half-up to 6
    places once, so 0.001225 x 0.001225 at 10% off nets 0.000001."""
    q = quantity.cast("decimal(22,6)")
    p = price.cast("decimal(22,6)")
    keep = (F.lit(1) - discount.cast("decimal(9,6)")).cast("decimal(9,6)")
    gross = F.round(q.cast("decimal(38,12)") * p.cast("decimal(38,12)"), 6)
    # quantity and price below 10^13 keep the three-way product exact before rounding.
    exact = q.cast("decimal(19,6)") * p.cast("decimal(19,6)")
    net = F.round(exact.cast("decimal(38,12)") * keep.cast("decimal(10,6)"), 6)
    return gross.cast("decimal(22,6)"), net.cast("decimal(22,6)")
