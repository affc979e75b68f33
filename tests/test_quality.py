"""Data-quality checks on small rows built by the test."""

from datetime import date

from atelier.plans import consolidation, quality

FACT = "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, " \
       "order_created_date date, order_completion_date date, order_status string, load_dttm timestamp_ntz"


def test_completion_anomalies(spark):
    fact = spark.createDataFrame([
        (1, 1, 1, 1, date(2025, 1, 10), None, "done", None),
        (2, 1, 1, 1, date(2025, 1, 10), date(2025, 1, 5), "Done", None),
        (3, 1, 1, 1, date(2025, 1, 10), date(2025, 1, 12), "done", None),
        (4, 1, 1, 1, date(2025, 1, 10), date(2025, 1, 12), None, None),
    ], FACT)
    got = {(r["order_id"], r["anomaly"], r["days"]) for r in quality.completion_anomalies(fact).collect()}
    assert got == {
        (1, "done_without_completion", None),
        (2, "completion_not_done", -5),
        (2, "completion_before_creation", -5),
        (4, "completion_not_done", 2),
    }


def test_key_profile_counts_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "k bigint")
    row = quality.key_profile(df, "t").first()
    assert (row["null_count"], row["duplicated_values"], row["rows_in_duplicates"]) == (1, 2, 5)


def test_source_key_conflicts_name_differing_columns(spark):
    from atelier.schemas import STAGED_COLUMNS, struct

    base = [7, date(2025, 1, 1), None, "created", 1, "M", "W", None, "m@x", 2, "p", "d", "t", None,
            3, "C", "A", None, "c@x"]
    other = list(base)
    other[3] = "done"
    other[15] = None
    staged = spark.createDataFrame([tuple(base), tuple(other)], struct(STAGED_COLUMNS))
    row = consolidation.source_key_conflicts(staged).first()
    assert row["n_versions"] == 2
    assert row["differing_columns"] == ["order_status", "customer_name"]
