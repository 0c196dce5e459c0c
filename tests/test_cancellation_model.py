"""Predicted cancellations: quality on a later year, and what a prediction may depend on."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staylens import jobs
from staylens.operators import cancellation_model as model
from staylens.schema import BOOKING_SCHEMA


@pytest.fixture(scope="module")
def bookings(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "reservations.parquet"))


def test_quality_and_saved_model(spark, sf001, scratch, bookings):
    scored = jobs.predict_cancellations(spark, sf001, scratch)
    latest = bookings.agg(F.max("arrival_date_year")).first()[0]
    assert scored.columns == ["index", "is_canceled", "probability"]
    assert scored.count() == bookings.where(F.col("arrival_date_year") == latest).count()
    assert scored.where("probability BETWEEN 0 AND 1 AND NOT isnan(probability)").count() == scored.count()
    quality = spark.read.parquet(os.path.join(scratch, "quality")).first()
    assert quality.roc_area >= 0.68 and quality.log_loss < quality.log_loss_of_share
    # Pairs of a cancelled and a kept booking in the right order, counted without Spark.
    known = [(r.probability, r.is_canceled) for r in scored.where("is_canceled IN (0, 1)").collect()]
    lower = sum(sum(p < q for p, c in known[::7] if not c) + sum(p == q for p, c in known[::7] if not c) / 2 for q, c in known[::7] if c)
    pairs = sum(c for _, c in known[::7]) * sum(not c for _, c in known[::7])
    assert lower / pairs == pytest.approx(quality.roc_area, abs=0.03)


def test_later_known_values_change_nothing(spark, bookings):
    earlier, latest = model.split_by_year(bookings)
    fitted = model.fit_cancellations(earlier, passes=3)
    changed = latest.withColumns(
        {"is_canceled": F.lit(None).cast("int"), "reservation_status": F.lit("x"), "reservation_status_date": F.lit(None).cast("string"), "assigned_room_type": F.lit("?"), "index": F.col("index") + 1}
    )
    before, after = (sorted(r.probability for r in model.score_cancellations(fitted, df).collect()) for df in (latest, changed))
    assert before == after


def test_one_outcome_or_none(spark, scratch):
    # Made-up bookings of which nothing but the year and the outcome is known.
    def table(rows):
        return spark.createDataFrame([{f.name: None for f in BOOKING_SCHEMA} | {"arrival_date_year": y, "is_canceled": c} for y, c in rows], BOOKING_SCHEMA)

    for rows, expected in (([(2016, 1), (2016, 1), (2016, None), (2017, 0), (None, 0)], 1.0), ([(2017, 1), (2017, None)], 0.5), ([(2016, 0), (2017, 1)], 0.0)):
        earlier, latest = model.split_by_year(table(rows))
        fitted = model.fit_cancellations(earlier)
        fitted.write().overwrite().save(f"{scratch}/constant")
        found = model.score_cancellations(PipelineModel.load(f"{scratch}/constant"), latest).collect()
        assert len(found) == latest.count() and {r.probability for r in found} == {expected}
    earlier, latest = model.split_by_year(table(rows).limit(0))
    assert model.score_cancellations(model.fit_cancellations(earlier), latest).count() == 0
    mixed = model.fit_cancellations(table([(2016, 1), (2016, 0), (2016, 0)]))
    assert model.score_cancellations(mixed, table([(2017, None)])).first().probability == pytest.approx(1 / 3, abs=0.01)


def test_one_large_split_is_trained_on_in_parts(bookings):
    # Equal rows are no reason for a large part.
    rows = model._spread(bookings.coalesce(1).withColumns({c: F.lit(None).cast(t) for c, t in bookings.dtypes})).persist()
    parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    rows.unpersist()
    assert sum(parts) == bookings.count() and max(parts) < sum(parts) / 2
