"""Warehouse merges: ids, quarantine, NULL-safe keys and repeatability."""

from datetime import date, datetime
from decimal import Decimal
from atelier.plans import consolidation, warehouse
from atelier.schemas import SCHEMAS, STAGED_COLUMNS, struct
from atelier.sources.tables import read_sources, read_warehouse

L1 = datetime(2027, 1, 10, 3, 0, 0)
OLD = datetime(2026, 1, 1)


def _staged(spark, rows):
    return spark.createDataFrame(rows, struct(STAGED_COLUMNS))


def _row(order_id, name, email, address, status="done"):
    # invented customers for the test; only the customer columns matter here
    return (order_id, date(2025, 1, 1), None, status,
            1, "Master", "Workshop", date(1970, 1, 1), "m@example.com",
            1, "cup", "clay cup", "kitchen", Decimal("10.00"),
            order_id, name, address, date(1990, 1, 1), email)


def test_customer_merge_updates_inserts_and_quarantines(spark):
    dim = spark.createDataFrame([
        (5, "Anna", "old street", date(1990, 1, 1), "anna@example.com", OLD),
        (6, "Boris", "same street", date(1990, 1, 1), None, OLD),
    ], SCHEMAS["d_customer"])
    staged = _staged(spark, [
        _row(1, "Anna", "anna@example.com", "new street"),     # changes the address
        _row(2, "Boris", None, "same street"),                 # NULL email matches NULL: unchanged
        _row(3, "Zoe", "zoe@example.com", "a"),                # conflicting details: quarantined
        _row(4, "Zoe", "zoe@example.com", "b"),
        _row(5, None, "x@example.com", "c"),                    # new; a NULL name sorts first
        _row(6, "Carl", "carl@example.com", "d"),               # new
    ])
    merged = warehouse.merge_dimension(dim, staged, warehouse.CUSTOMER_DIM, L1)
    rows = {r["customer_id"]: r for r in merged.dimension.collect()}
    assert rows[5]["customer_address"] == "new street" and rows[5]["load_dttm"] == L1
    assert rows[6]["load_dttm"] == OLD
    assert rows[7]["customer_name"] is None and rows[8]["customer_name"] == "Carl"
    assert rows[7]["load_dttm"] == L1
    assert all(r["customer_name"] != "Zoe" for r in rows.values())
    assert {r["customer_address"] for r in merged.quarantine.collect()} == {"a", "b"}


def test_load_is_repeatable(spark, sf_small):
    src = read_sources(spark, sf_small)
    staged = consolidation.consolidate_sources(src)
    first = warehouse.load_warehouse(read_warehouse(spark, sf_small), staged, L1).warehouse
    tables = {name: df.checkpoint() for name, df in first.tables().items()}
    again = warehouse.load_warehouse(
        read_warehouse(spark, sf_small).replace(**tables), staged, datetime(2027, 1, 11, 3)
    ).warehouse
    for name, df in tables.items():
        other = again.tables()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_classification_kinds(spark, sf_small):
    fact = read_warehouse(spark, sf_small).f_order
    rows = spark.createDataFrame([
        (1, 1, 1, 1, date(2025, 1, 1), None, "created"),
        (1, 2, 1, 1, date(2025, 1, 1), None, "created"),
        (-5, 1, 1, 1, date(2025, 1, 1), None, "created"),
    ], struct([c for c in SCHEMAS["f_order"].fieldNames() if c != "load_dttm"]))
    kinds = {r["order_id"]: r["change_kind"] for r in warehouse.classify_staged_orders(fact, rows).collect()}
    assert kinds == {1: "conflict", -5: "new"}
