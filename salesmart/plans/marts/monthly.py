"""Monthly marts: revenue per supplier, top category and top employee.

``total_gross_revenue`` is net of discount, despite its established name. Orders without a date
are grouped under a null month. The two top marts rank before joining the dimensions, so a month
whose top-ranked key is null or unknown is dropped rather than assigned to the runner-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import format_month
from salesmart.functions.money import MONEY_TYPE, money_sum
from salesmart.operators.joins import union_all
from salesmart.operators.ranking import top_n_per_group, with_rank
from salesmart.plans.marts.sales import (
    read_priced_lines,
    read_priced_orders,
    read_stored_priced_lines,
)
from salesmart.session import map_concurrently
from salesmart.sinks.csv_output import publish_csv
from salesmart.sources.tables import Location, read_table, read_tables
from salesmart.storage.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)

TOTAL_REVENUE_COLUMN = "total_gross_revenue"
SUPPLIER_MART = "dm_supplier_monthly_revenue"
CATEGORY_MART = "dm_top_selling_category"
EMPLOYEE_MART = "dm_top_employee_by_revenue"
MART_TYPES = {
    name: {
        "month": "string",
        f"{entity}_id": "bigint",
        f"{entity}_name": "string",
        TOTAL_REVENUE_COLUMN: MONEY_TYPE,
    }
    for name, entity in (
        (SUPPLIER_MART, "supplier"),
        (CATEGORY_MART, "category"),
        (EMPLOYEE_MART, "employee"),
    )
}


def monthly_revenue(sales: DataFrame, key: str) -> DataFrame:
    """Sum revenue per month and key from priced lines, priced orders or partial aggregates."""
    return sales.groupBy("month", key).agg(
        money_sum("revenue_pips").alias(TOTAL_REVENUE_COLUMN)
    )


def supplier_names(suppliers: DataFrame) -> DataFrame:
    """Return supplier ids with the company name as ``supplier_name``."""
    return suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))


def employee_names(employees: DataFrame) -> DataFrame:
    """Return employee ids with names formatted as "last, first", or null if either part is null."""
    full_name = F.concat("last_name", F.lit(", "), "first_name")
    return employees.select("employee_id", full_name.alias("employee_name"))


def supplier_mart(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return monthly revenue for each known supplier."""
    return (
        monthly_revenue(sales, "supplier_id")
        .join(supplier_names(suppliers), "supplier_id")
        .select(format_month(), "supplier_id", "supplier_name", TOTAL_REVENUE_COLUMN)
    )


def category_mart(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each month's top categories by revenue from known products, including ties."""
    return (
        top_n_per_group(
            monthly_revenue(sales.where("product_known"), "category_id"),
            ["month"],
            TOTAL_REVENUE_COLUMN,
        )
        .join(categories, "category_id")
        .select(format_month(), "category_id", "category_name", TOTAL_REVENUE_COLUMN)
    )


def employee_mart(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each month's top employees by revenue, including ties."""
    return (
        top_n_per_group(
            monthly_revenue(sales, "employee_id"), ["month"], TOTAL_REVENUE_COLUMN
        )
        .join(employee_names(employees), "employee_id")
        .select(format_month(), "employee_id", "employee_name", TOTAL_REVENUE_COLUMN)
    )


def build_marts(
    sales: DataFrame, location: Location, scratch_dir: str
) -> dict[str, DataFrame]:
    """Build the three marts, keyed by output name, using the dimensions at ``location``.

    The priced lines are scanned once, and their aggregates are materialized in ``scratch_dir``.
    """
    return build_marts_from_aggregates(
        materialize(aggregate_mart_revenue(sales), scratch_dir), location
    )


def aggregate_mart_revenue(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate revenue at each mart's ``grain``. Results are additive across sets of lines.

    The ``extra_keys`` columns are added to every grouping set.
    """
    grouping_sets = [
        ["month", "supplier_id"],
        ["month", "product_known", "category_id"],
        ["month", "employee_id"],
    ]
    columns = ["month", "supplier_id", "product_known", "category_id", "employee_id"]
    grain = F.expr("""CASE WHEN grouping(supplier_id) = 0 THEN 'supplier'
                WHEN grouping(category_id) = 0 THEN 'category' ELSE 'employee' END""")
    return sales.groupingSets(
        [[*keys, *extra_keys] for keys in grouping_sets], *columns, *extra_keys
    ).agg(grain.alias("grain"), F.sum("revenue_pips").alias("revenue_pips"))


def build_marts_from_aggregates(
    aggregates: DataFrame, location: Location
) -> dict[str, DataFrame]:
    """Build the three marts, keyed by output name, from stored ``aggregate_mart_revenue`` rows."""
    suppliers, categories, employees = read_tables(
        aggregates.sparkSession, location, "suppliers", "categories", "employees"
    )
    return {
        SUPPLIER_MART: supplier_mart(aggregates.where("grain = 'supplier'"), suppliers),
        CATEGORY_MART: category_mart(
            aggregates.where("grain = 'category'"), categories
        ),
        EMPLOYEE_MART: employee_mart(aggregates.where("grain = 'employee'"), employees),
    }


def mart_sort_order(mart: DataFrame) -> list[Column]:
    """Return the sort keys: month (nulls first), revenue descending (nulls last), then id."""
    return [
        F.asc_nulls_first("month"),
        F.desc_nulls_last(TOTAL_REVENUE_COLUMN),
        F.asc(mart.columns[1]),
    ]


def publish_mart(mart: DataFrame, name: str, output: str | None) -> DataFrame:
    """Materialize a mart once, write it as the sorted CSV output ``name`` and return its rows."""
    materialized = materialize(mart)
    output_dir = output or create_scratch_folder(mart.sparkSession, "output")
    publish_csv(
        materialized.orderBy(mart_sort_order(materialized)), f"{output_dir}/{name}"
    )
    return materialized


def supplier_monthly_revenue(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build the monthly supplier revenue mart and publish it under ``output``.

    A line is included, at its billed price, if its order, product and supplier all exist.
    """
    suppliers = read_table(spark, location, "suppliers")
    mart = supplier_mart(read_priced_lines(spark, location), suppliers)
    return publish_mart(mart, SUPPLIER_MART, output)


def top_selling_category(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build the monthly top-selling category mart and publish it under ``output``.

    One row per month and top category, including ties, from lines whose order and product exist.
    """
    categories = read_table(spark, location, "categories")
    mart = category_mart(read_priced_lines(spark, location), categories)
    return publish_mart(mart, CATEGORY_MART, output)


def top_employee_by_revenue(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Build the mart of each month's top employee by revenue and publish it under ``output``.

    One row per month and top employee, including ties, from all lines whose order exists.
    """
    employees = read_table(spark, location, "employees")
    mart = employee_mart(read_priced_orders(spark, location), employees)
    return publish_mart(mart, EMPLOYEE_MART, output)


def publish_monthly_marts(
    spark: SparkSession,
    location: Location,
    output: str | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Build and publish all three marts in a single pass over the order lines.

    Set ``lines`` to the table written by ``order_line_revenue`` to skip the upstream joins too.
    Returns the union of the three marts, with a ``mart`` column identifying each row's source.
    """
    sales = (
        read_stored_priced_lines(spark, lines)
        if lines
        else read_priced_lines(spark, location)
    )
    with temporary_folder(spark, "marts") as scratch_dir:
        marts = build_marts(sales, location, scratch_dir)

        def publish(name: str) -> DataFrame:
            published = publish_mart(marts[name], name, output).toDF(
                "month", "id", "name", TOTAL_REVENUE_COLUMN
            )
            return published.select(F.lit(name).alias("mart"), "*")

        return union_all(map_concurrently(spark, publish, marts))


def employee_monthly_rank(spark: SparkSession, location: Location) -> DataFrame:
    """Rank all employees by monthly revenue, giving the full ranking behind the top-employee mart.

    Null and unknown employees are included. Ties share a rank and leave a gap after it.
    """
    totals = monthly_revenue(read_priced_orders(spark, location), "employee_id")
    return (
        with_rank(totals, ["month"], TOTAL_REVENUE_COLUMN)
        .join(
            employee_names(read_table(spark, location, "employees")),
            "employee_id",
            "left",
        )
        .withColumn("employee_rank", F.col("place").cast("int"))
        .select(
            format_month(),
            "employee_id",
            "employee_name",
            TOTAL_REVENUE_COLUMN,
            "employee_rank",
        )
    )


def preview_supplier_revenue(
    spark: SparkSession, location: Location, rows: int = 50
) -> DataFrame:
    """Return the sorted supplier mart's first rows, numbered from 1, without publishing it."""
    suppliers = read_table(spark, location, "suppliers")
    mart = supplier_mart(read_priced_lines(spark, location), suppliers)
    sort_order = mart_sort_order(mart)
    # Each task keeps only its local top N, so the window processes at most ``rows`` rows.
    row_number = F.row_number().over(Window.orderBy(*sort_order))
    return (
        mart.orderBy(sort_order)
        .limit(rows)
        .select(row_number.alias("row_position"), "*")
    )
