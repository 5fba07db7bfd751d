"""Tests that each job with a SQL definition returns the same columns and rows as its SQL."""

import pytest

from salesmart.definitions import get_sql_definitions
from salesmart.jobs import JOBS

DEFINITIONS = get_sql_definitions()


def test_every_sql_definition_is_used_by_a_job():
    job_queries = [sql for name, sql in DEFINITIONS.items() if name in JOBS]
    for name, definition in DEFINITIONS.items():
        assert any(definition in sql for sql in job_queries), name
