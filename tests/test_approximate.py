"""Approximate statistics stay within their stated error against exact answers."""

import pandas as pd

from atelier.plans import approximate
from atelier.sources.tables import read_warehouse
from helpers import duckdb_over


def test_median_is_a_median(spark, sf_medium):
    got = approximate.approx_median_completion_days(read_warehouse(spark, sf_medium)).toPandas()
    values = duckdb_over(sf_medium).execute("""
        SELECT f.customer_id, strftime(f.order_created_date, '%Y-%m') AS report_period,
               date_diff('day', f.order_created_date, f.order_completion_date) AS days
        FROM f_order f JOIN d_product p USING (product_id)
        WHERE f.customer_id IN (SELECT customer_id FROM d_customer)
          AND f.order_completion_date IS NOT NULL
    """).fetchdf()
    merged = values.merge(got, on=["customer_id", "report_period"])
    grouped = merged.groupby(["customer_id", "report_period"])
    below = grouped.apply(lambda g: (g.days <= g.approx_median_days).mean(), include_groups=False)
    above = grouped.apply(lambda g: (g.days >= g.approx_median_days).mean(), include_groups=False)
    assert len(got) == values.groupby(["customer_id", "report_period"]).ngroups
    assert (below >= 0.49).all() and (above >= 0.49).all()


def test_distinct_customers_within_five_percent(spark, sf_medium):
    got = approximate.approx_distinct_customers_monthly(read_warehouse(spark, sf_medium).f_order).toPandas()
    exact = duckdb_over(sf_medium).execute("""
        SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(DISTINCT customer_id) AS n
        FROM f_order GROUP BY 1""").fetchdf()
    merged = exact.merge(got, on="report_period", how="outer")
    assert merged.notna().all().all()
    assert ((merged.approx_customers - merged.n).abs() <= 0.05 * merged.n).all()


def test_heavy_hitters(spark, sf_medium):
    got = approximate.heavy_hitter_craftsmen(read_warehouse(spark, sf_medium).f_order).toPandas()
    exact = duckdb_over(sf_medium).execute("""
        SELECT craftsman_id, count(*) AS n, sum(count(*)) OVER () AS total
        FROM f_order WHERE craftsman_id IS NOT NULL GROUP BY 1""").fetchdf()
    merged = exact.merge(got, on="craftsman_id", how="left")
    heavy = merged[merged.n > 0.01 * merged.total]
    light = merged[merged.n < 0.005 * merged.total]
    assert heavy.approx_orders.notna().all() and light.approx_orders.isna().all()
    kept = merged[merged.approx_orders.notna()]
    assert ((kept.approx_orders - kept.n).abs() <= 0.001 * kept.total).all()


def test_deciles(spark, sf_medium):
    got = approximate.approx_completion_quantiles_by_type(read_warehouse(spark, sf_medium)).toPandas()
    values = duckdb_over(sf_medium).execute("""
        SELECT p.product_type, date_diff('day', f.order_created_date, f.order_completion_date) AS days
        FROM f_order f JOIN d_product p USING (product_id)
        WHERE f.order_completion_date IS NOT NULL AND f.order_created_date IS NOT NULL""").fetchdf()
    for row in got.itertuples():
        days = values[values.product_type.isna()].days if pd.isna(row.product_type) else \
            values[values.product_type == row.product_type].days
        assert len(row.deciles) == 9
        for i, v in enumerate(row.deciles):
            q = (i + 1) / 10
            assert (days <= v).mean() >= q - 0.01 and (days >= v).mean() >= 1 - q - 0.01
