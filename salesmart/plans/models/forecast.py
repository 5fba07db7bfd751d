"""Seasonal forecast of each category's monthly revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_diff
from salesmart.functions.money import coalesce_zero
from salesmart.plans.marts.monthly import TOTAL_REVENUE_COLUMN, monthly_revenue
from salesmart.plans.marts.sales import read_priced_lines
from salesmart.plans.models import DEFAULT_CUTOFF
from salesmart.sources.tables import Location, read_table

HORIZON_MONTHS = 6
LEVEL_MONTHS = 6


def category_revenue_forecast(
    spark: SparkSession, location: Location, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each category's revenue for six months from ``cutoff``, alongside the actuals.

    A category's level is its mean revenue over the preceding six months. The forecast multiplies
    that level by the ratio of the target month's revenue to the corresponding level in prior years,
    which captures both seasonality and trend. Years whose level window has a month without sales
    are excluded. If no years remain, the forecast falls back to the level.
    """
    start_month = F.lit(cutoff.replace(day=1))
    offset = month_diff("month", start_month)
    revenue_by_offset = F.map_from_entries(
        F.collect_list(F.struct(offset, coalesce_zero(TOTAL_REVENUE_COLUMN)))
    )
    # One map entry per calendar month, keyed by its offset from the start month.
    series = (
        monthly_revenue(read_priced_lines(spark, location), "category_id")
        .where("month IS NOT NULL")
        .join(
            read_table(spark, location, "categories").select("category_id"),
            "category_id",
        )
        .groupBy("category_id")
        .agg(revenue_by_offset.alias("revenue"), F.min(offset).alias("first_offset"))
        .where("first_offset < 0")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_MONTHS - 1))))
    )
    past_revenue, past_level = map(
        _sum_over_usable_years, [_revenue("ahead - 12 * back"), _level("back")]
    )
    forecast_sql = f"greatest(0, {_level(0)}) * greatest(0, nvl(try_divide({past_revenue}, {past_level}), 1))"
    return series.select(
        "category_id",
        F.add_months(start_month, "ahead").cast("string").alias("month"),
        coalesce_zero(F.expr("revenue[ahead]")).alias("actual_revenue"),
        F.expr(forecast_sql).alias("forecast_revenue"),
    )


def _revenue(offset: int | str) -> str:
    return f"nvl(double(revenue[{offset}]), 0)"


def _level_months(years_back: int | str) -> list[str]:
    return [
        _revenue(f"-12 * {years_back} - {lag}") for lag in range(1, LEVEL_MONTHS + 1)
    ]


def _level(years_back: int | str) -> str:
    return f"({' + '.join(_level_months(years_back))}) / {LEVEL_MONTHS}"


def _sum_over_usable_years(term: str) -> str:
    """Build SQL that sums ``term`` over prior years, with ``back`` bound to the year offset.

    Only years with positive revenue in every month of the level window are included.
    """
    is_usable = f"least({', '.join(_level_months('back'))}) > 0"
    year_offsets = "sequence(1, greatest(1, int(-first_offset div 12)))"
    return f"aggregate({year_offsets}, 0D, (total, back) -> total + if({is_usable}, {term}, 0))"
