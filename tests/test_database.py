"""Tests for JDBC reads and staging, using a Derby database embedded in the Spark JVM."""

from dataclasses import replace
from uuid import uuid4

import pytest
from salesmart.plans.marts.monthly import supplier_monthly_revenue
from salesmart.plans.staging.relational import extract_table, stage_into_database
from salesmart.schema import TABLES
from salesmart.sources.database import Database
from salesmart.sources.tables import read_table
from tests.support.datasets import line


@pytest.fixture
def database():
    properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "create": "true"}
    return Database(
        f"jdbc:derby:memory:{uuid4().hex}", properties, {"order_headers": "orders"}
    )


def populate_database(spark, database, folder, *tables):
    """Copy tables into the database, renaming columns (e.g. order_id to orderID)."""
    for table in tables:
        df = read_table(spark, folder, table)
        df = df.toDF(
            *[name.replace("_id", "ID").replace("_", "") for name in df.columns]
        )
        name = database.table_name(TABLES[table])
        df.write.jdbc(database.url, name, properties=database.properties)


def test_repr_omits_credentials():
    # Dummy password used only in this test.
    assert "sesame" not in repr(Database("jdbc:derby:memory:x", {"password": "sesame"}))
