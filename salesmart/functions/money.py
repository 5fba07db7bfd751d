"""Exact fixed-point money arithmetic.

Prices and discounts each have two decimal places, so every amount is an integer number of pips
(ten-thousandths of the currency unit). Jobs multiply, shuffle and sum pips as 64-bit integers,
which is much cheaper than wide decimals, and convert totals to decimals for publishing. The integer
range is nine times the largest publishable amount; in ANSI mode an overflow fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"
# Marks an overflowed amount, deferring the error until the amount is known to affect the result.
OVERFLOW_SENTINEL = -(2**63)


def hundredths(column: str) -> Column:
    """Convert a price or discount to an integer number of hundredths.

    With at most 12 digits, the floating-point error in the scaled value is below 0.001, so
    rounding to the nearest integer is always exact.
    """
    return F.expr(f"bigint(rint(double({column}) * 100))")


def line_revenue_pips() -> Column:
    """Compute unit_price * (1 - discount) * quantity in pips; null if any factor is null."""
    return hundredths("unit_price") * (100 - hundredths("discount")) * F.col("quantity")


def try_line_revenue_pips() -> Column:
    """Like ``line_revenue_pips``, but return ``OVERFLOW_SENTINEL`` instead of failing on overflow.

    Use this for order lines that a later join may drop.
    """
    net_unit_pips = hundredths("unit_price") * (100 - hundredths("discount"))
    quantity = F.col("quantity")
    revenue_pips = F.coalesce(
        F.try_multiply(net_unit_pips, quantity), F.lit(OVERFLOW_SENTINEL)
    )
    return F.when(net_unit_pips.isNotNull() & quantity.isNotNull(), revenue_pips)


def try_sum_pips(pips: str) -> Column:
    """Sum amounts in pips, returning ``OVERFLOW_SENTINEL`` if the sum or any input overflowed."""
    total = f"coalesce(try_sum({pips}), {OVERFLOW_SENTINEL}L)"
    return F.expr(f"if(min({pips}) > {OVERFLOW_SENTINEL}L, {total}, min({pips}))")


def raise_on_overflow(pips: str, month: str = "month") -> str:
    """Return SQL that fails the job on ``OVERFLOW_SENTINEL`` and passes other amounts through.

    The message includes the order month, which also stops Spark pushing the check below the join.
    """
    error_sql = f"raise_error(concat_ws(' ', 'revenue overflows in the month', string({month})))"
    return f"if({pips} = {OVERFLOW_SENTINEL}L, {error_sql}, {pips}) AS {pips}"


def pips_to_money(pips: Column | str) -> Column:
    """Convert an amount in pips to the published decimal type."""
    return ((F.col(pips) if isinstance(pips, str) else pips) * F.expr("0.0001BD")).cast(
        MONEY_TYPE
    )


def money_to_pips(amount: str) -> Column:
    """Convert a decimal amount to pips; the inverse of ``pips_to_money``."""
    return F.expr(f"bigint({amount} * 10000)")


def money_sum(pips: Column | str) -> Column:
    """Sum pips into a decimal amount, ignoring nulls; null if there are no non-null values."""
    return pips_to_money(F.sum(pips))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``MONEY_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)
