"""Tests for data quality checks and reports against hand-calculated results for a small shop.

All data is synthetic, including the malformed records. It covers ties, nulls, orphan foreign keys
and boundary values for the rules.
"""

from datetime import date, timedelta
from decimal import Decimal
from math import log

import pytest

from salesmart.jobs import JOBS
from salesmart.schema import TABLES
from tests.support.datasets import make_export_records, line, write_folder

JAN, APR = "2024-01-01", "2024-04-01"
JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
APR_29 = date(2024, 4, 29)
FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


SHOP_TABLES = {
    "regions": table("region_id region_description", (1, "North"), (2, "South")),
    "territories": table(
        "territory_id region_id", ("01", 1), ("02", 1), ("03", 2), ("04", 9)
    ),
    "suppliers": table("supplier_id company_name", (1, "Leaf"), (2, "Idle")),
    "shippers": table("shipper_id company_name", (1, "Van")),
    "categories": table("category_id category_name", (1, "Tea"), (2, "Unused")),
    "products": table(
        "product_id product_name supplier_id category_id discontinued unit_price units_in_stock "
        "units_on_order reorder_level",
        (1, "Green", 1, 1, 0, Decimal(10), 5, None, 5),
        (2, "Black", 1, 1, None, Decimal(20), 9, 1),
        (3, "Loose", 9, None, 0),
        (4, "Old", None, 1, 1),
    ),
    "customers": table(
        "customer_id company_name country",
        ("A", "Alpha", "DE"),
        ("B", "Beta", "DE"),
        ("C", "Gamma"),
        ("D",),
    ),
    "employees": table("employee_id", (1,), (2,), (3,)),
    "employee_territories": table(
        "employee_id territory_id", (1, "01"), (1, "01"), (1, "02"), (1, "03"), (2, "1")
    ),
    "order_headers": table(
        "order_id customer_id employee_id order_date required_date shipped_date ship_via freight",
        (1, "A", 1, JAN_30, JAN_31, JAN_31, 1, Decimal("1.5")),
        (2, "B", 2, JAN_30, JAN_31, date(2024, 2, 2), 1),
        (3, "A", 1, APR_29, None, None, 7),
        (4, "C", None, JAN_31, None, JAN_30, 1, Decimal(2)),
        (5, "a", 2),
        (6,),
    ),
    "order_details": [
        *[line(1, 1, "10", 2)] * 2,
        line(1, 8, "1", 0, "1"),
        line(2, 2, "20", 4, "0.5"),
        line(2, 2, "20", None, "0.5"),
        line(3, 1, "8"),
        line(4, 2, "0"),
        line(4, 3, "5", -1),
        line(5, 3, "10"),
        line(9, 1, "132"),
    ],
    "source_records": make_export_records(
        *[
            (1, "regions", text)
            for text in ("1,NA", '01,"NA"', ",Na", " 2,x", '3,"open')
        ],
        (1, "nowhere", "1"),
        (1, "order_details", "1,1,10,1,0"),
        (2, "order_details", "3,1,8.5,2,0"),
        (2, "order_details", "6,,1,1,0"),
        (2, "products", "1,Green,1,1,,9.5,5,,5,0"),
    ),
}


def detected(day, name, default, **overrides):
    return [
        (day, name, column, *overrides.get(column, default))
        for column in TABLES[name].columns
    ]


EXPECTED = {
    "source_missing_values": [
        ("regions", "region_description", "NA", 2, 0.5),
        ("regions", "region_id", "", 1, 0.25),
        ("order_details", "product_id", "", 1, 1 / 3),
        ("products", "quantity_per_unit", "", 1, 1.0),
        ("products", "units_on_order", "", 1, 1.0),
    ],
    "detect_csv_schema": [
        *detected(FIRST, "regions", (2, "string"), region_id=(3, "string")),
        *detected(FIRST, "order_details", (1, "integer")),
        *detected(
            SECOND,
            "order_details",
            (2, "integer"),
            product_id=(1, "integer"),
            unit_price=(2, "decimal"),
        ),
        *detected(
            SECOND,
            "products",
            (1, "integer"),
            product_name=(1, "string"),
            quantity_per_unit=(0, "empty"),
            unit_price=(1, "decimal"),
            units_on_order=(0, "empty"),
        ),
    ],
    "source_type_violations": [
        (4, "regions", FIRST, "mistyped", "region_id", " 2"),
        (5, "regions", FIRST, "malformed", None, None),
        (6, "nowhere", FIRST, "unknown_table", None, None),
    ],
    "source_primary_key_violations": [
        (FIRST, "regions", "1", 2, 1, 1),
        (FIRST, "regions", None, 1, 1, 3),
    ],
    "skipped_changes_audit": [("products", "1", "unit_price", "10.00", "9.50", 10)],
    "line_list_price_as_of": [
        (7, FIRST, 1, 1, 10, 10, "staged", 0),
        (8, SECOND, 3, 1, 8.5, 9.5, "export", -1),
        (9, SECOND, 6, None, 1, None, "unknown", None),
    ],
    "top_employee_restatement": [
        (JAN, 1, 40, None, "lost"),
        (JAN, 2, 40, 40, "same"),
        (APR, 1, 8, 17, "restated"),
        (None, 2, 10, 10, "same"),
    ],
    "foreign_key_orphans": [
        ("territories", "region_id", "regions", "9", 1),
        ("products", "supplier_id", "suppliers", "9", 1),
        ("order_headers", "customer_id", "customers", "a", 1),
        ("order_headers", "ship_via", "shippers", "7", 1),
        ("order_details", "order_id", "order_headers", "9", 1),
        ("order_details", "product_id", "products", "8", 1),
        ("employee_territories", "territory_id", "territories", "1", 1),
    ],
    "double_counted_lines": [
        (1, 1, 2, 1, "repeat", 40, 20),
        (2, 2, 2, 2, "correction", 40, 0),
    ],
    "mart_reconciliation": [
        (JAN, "counted", 4, 80),
        (JAN, "no_revenue", 1, None),
        (JAN, "no_supplier", 1, -5),
        (JAN, "no_product", 1, 0),
        (APR, "counted", 1, 8),
        (None, "no_supplier", 1, 10),
        (None, "no_order", 1, 132),
    ],
    "unreferenced_rows": [
        ("order_headers", "6"),
        ("products", "4"),
        ("customers", "D"),
        ("employees", "3"),
        ("suppliers", "2"),
        ("categories", "2"),
    ],
    "top_products_per_category": [
        (JAN, 1, "Tea", 1, "Green", 40, 1, 0.5),
        (JAN, 1, "Tea", 2, "Black", 40, 1, 0.5),
        (APR, 1, "Tea", 1, "Green", 8, 1, 1.0),
    ],
    "top_customer_per_country": [
        (JAN, "DE", "A", "Alpha", 40, 1),
        (JAN, "DE", "B", "Beta", 40, 1),
        (JAN, None, "C", "Gamma", -5, 1),
        (APR, "DE", "A", "Alpha", 8, 1),
    ],
    "revenue_rollup": [
        ("month_category", 2024, 1, 1, 5, 3, 80),
        ("month_category", 2024, 1, None, 1, 1, -5),
        ("month_category", 2024, 4, 1, 1, 1, 8),
        ("month_category", None, None, None, 1, 1, 10),
        ("month", 2024, 1, None, 6, 3, 75),
        ("month", 2024, 4, None, 1, 1, 8),
        ("month", None, None, None, 1, 1, 10),
        ("year_category", 2024, None, 1, 6, 4, 88),
        ("year_category", 2024, None, None, 1, 1, -5),
        ("year_category", None, None, None, 1, 1, 10),
        ("year", 2024, None, None, 7, 4, 83),
        ("year", None, None, None, 1, 1, 10),
        ("category", None, None, 1, 6, 4, 88),
        ("category", None, None, None, 2, 2, 5),
        ("total", None, None, None, 8, 5, 93),
    ],
    "supplier_revenue_trend": [
        (1, JAN, 80, None, None, None, 80, 80),
        (1, "2024-02-01", 0, 80, None, None, 80, 80),
        (1, "2024-03-01", 0, 0, None, None, 80, 80),
        (1, APR, 8, 0, None, None, 88, 8),
    ],
    "region_monthly_revenue": [
        (JAN, 1, "North", 40, 20.0),
        (JAN, 2, "South", 40, 20.0),
        (JAN, None, None, 35, 35.0),
        (APR, 1, "North", 8, 4.0),
        (APR, 2, "South", 8, 4.0),
        (None, None, None, 10, 10.0),
    ],
    "shipper_performance": [
        (JAN, 1, "Van", 3, 0, 1, 0.5, 2.0, 2.0, 3.5),
        (APR, 7, None, 1, 1, 0, None, None, None, None),
        (None, None, None, 2, 2, 0, None, None, None, None),
    ],
    "open_order_backlog": [
        (JAN_30, 2, 0, 80),
        (JAN_31, 1, 0, 40),
        (date(2024, 2, 1), 1, 1, 40),
        *[(JAN_30 + timedelta(days), 0, 0, 0) for days in range(3, 90)],
        (APR_29, 1, 0, 8),
    ],
    "price_waterfall": [(JAN, 1, 4, 1, 140, 20, 40, 80), (APR, 1, 1, 0, 10, 2, 0, 8)],
    "product_stock_cover": [
        (1, 1, "Leaf", 5, 1, 450.0, True),
        (2, 1, "Leaf", 10, 1, 900.0, False),
        (3, 9, None, 0, 0, None, False),
    ],
    "customer_rfm": [
        ("A", 0, 2, 48, 4, 4, 4),
        ("B", 90, 1, 40, 1, 1, 2),
        ("C", 89, 1, -5, 2, 1, 1),
    ],
    "customer_cohorts": [(JAN, 0, 3, 3, 1.0, 75), (JAN, 3, 3, 1, 1 / 3, 8)],
    "product_abc": [
        (1, 180, 1, 0.8, "A"),
        (2, 40, 2, 220 / 225, "B"),
        (3, 5, 3, 1.0, "C"),
    ],
    "discount_response": [(1, 6, 3.2 * log(2), 0.4 * log(2), 0.64)],
}


def test_export_completeness_is_robust_to_outliers_and_flags_missing_batches(
    spark, tmp_path
):
    sizes = enumerate([10, 10, 300, 10, 10, 30, 3], start=1)
    records = make_export_records(
        *[(day, "regions", "") for day, size in sizes for _ in range(size)]
    )
    folder = write_folder(tmp_path, source_records=records)
    result_df = JOBS["export_completeness"](spark, folder, until=date(2025, 1, 9))
    rows = sorted(result_df.where("source_table = 'regions'").collect())
    expected = ["ok", "ok", "swollen", "ok", "ok", "ok", "short", "missing", "missing"]
    assert [row.finding for row in rows] == expected
    assert [row.usual_records for row in rows] == [None, *[10] * 8]
