"""The completion-days model beats predicting the training median by the required margin."""

from pyspark.sql import functions as F

from atelier.plans import model
from atelier.sources.tables import read_warehouse


def test_holdout_error(spark, sf_medium):
    wh = read_warehouse(spark, sf_medium)
    labelled = model.labelled_orders(wh)
    predictions = model.completion_days_model(wh)
    holdout = labelled.where(F.col("order_id") % 10 == 0).select("order_id", "days")
    assert predictions.count() == holdout.count()
    scored = predictions.join(holdout, "order_id")
    assert scored.where(F.col("predicted_days").isNull() | (F.col("predicted_days") < 0)).count() == 0
    mae = scored.agg(F.avg(F.abs(F.col("predicted_days") - F.col("days")))).first()[0]
    median = labelled.where(F.col("order_id") % 10 != 0).agg(F.percentile("days", 0.5)).first()[0]
    baseline = holdout.agg(F.avg(F.abs(F.col("days") - F.lit(median)))).first()[0]
    assert mae <= 0.85 * baseline
