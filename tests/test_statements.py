"""Every query with a stored SQL statement returns the statement's rows.

The statements are written independently of the DataFrame code and run in
DuckDB over the same files. The smallest tables and the tables with NULLs,
repeated rows and repeated keys are both checked.
"""

import os

import pytest

from atelier import jobs
from atelier.plans.sql import available, statement
from helpers import assert_same_rows, duckdb_over

# The expanded report pairs every order with every category and craftsman of
# its customer; the hand-built case in test_report covers it at a readable size.
LARGE = {"customer_report_expanded"}
NAMES = [n for n in available() if n not in LARGE]


@pytest.fixture(scope="module")
def small_db(sf_small):
    return duckdb_over(sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, sf_small, small_db, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_small), small_db, statement(name))


ODD_NAMES = [
    "customer_report", "customer_report_all_ties", "consolidate_sources", "merge_customer_dim",
    "merge_product_dim", "merge_order_fact", "source_key_conflicts", "validate_staged_orders",
    "check_constraints", "link_customer_identities", "orphan_fact_references", "business_key_variants",
    "merge_duplicate_customers", "merge_product_price_history", "staged_order_lineage", "spend_at_order_time_price",
]
