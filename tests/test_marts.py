"""Tests for the business rules of the three marts, using a small hand-written dataset."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from salesmart.functions.money import line_revenue_pips
from salesmart.plans.quality.reconciliation import vanished_winners
from salesmart.sources.tables import read_table
from tests.support.datasets import line, write_folder

JANUARY, FEBRUARY = "2020-01-01", "2020-02-01"


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    orders = [
        (1, 1, date(2020, 1, 31)),
        (2, 2, date(2020, 1, 1)),
        (3, None, date(2020, 2, 1)),
        (4, 1, date(2020, 2, 2)),
        (5, 1, None),
        (6, 2, date(2020, 3, 1)),
    ]
    return write_folder(
        tmp_path_factory.mktemp("shop"),
        suppliers=[
            {"supplier_id": 1, "company_name": "Leaf, Inc."},
            {"supplier_id": 2},
        ],
        categories=[
            {"category_id": n, "category_name": name} for n, name in enumerate("XAB")
        ],
        employees=[
            {"employee_id": 1, "last_name": "Lund", "first_name": "Ada"},
            {"employee_id": 2, "last_name": "Solo"},
        ],
        products=[
            {
                "product_id": 1,
                "supplier_id": 1,
                "category_id": 1,
                "unit_price": Decimal(999),
            },
            {"product_id": 2, "supplier_id": 2, "category_id": 2},
            {"product_id": 3, "supplier_id": 2},
        ],
        order_headers=[
            dict(zip(("order_id", "employee_id", "order_date"), row)) for row in orders
        ],
        order_details=[
            # The two January orders tie on revenue.
            line(1, 1, "10", 4, "0.25"),
            *[line(2, 2, "15")] * 2,
            # February's highest-revenue order has no employee, and its product has no category.
            line(3, 3, "100"),
            line(4, 1, "50"),
            # The undated order has null revenue; the orphan line is excluded from every mart.
            line(5, 1, None),
            line(7, 1, "1000"),
        ],
    )


def test_revenue_overflow_raises_instead_of_wrapping(spark, tmp_path):
    folder = write_folder(
        tmp_path, order_details=[line(1, 1, "9999999999.99", 2**31 - 1)]
    )
    with pytest.raises(ArithmeticException):
        read_table(spark, folder, "order_details").select(line_revenue_pips()).collect()
