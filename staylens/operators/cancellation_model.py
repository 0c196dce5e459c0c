"""The probability that a booking gets cancelled, learnt from bookings of earlier years.

Every value becomes a category: text as it is but for case and blanks, numbers
by their order of magnitude, so that missing and extreme values need no care.
The categories are hashed into one sparse vector for a logistic regression,
which Spark fits in passes over all bookings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is known when a booking is made. Its status, the dates and the room that
#: was assigned come later and are never used.
MEASURES = [
    "lead_time", "arrival_date_week_number", "arrival_date_day_of_month", "stays_in_weekend_nights", "stays_in_week_nights",
    "adults", "children", "babies", "previous_cancellations", "previous_bookings_not_canceled", "booking_changes",
    "days_in_waiting_list", "adr", "required_car_parking_spaces", "total_of_special_requests",
]
CATEGORIES = [
    "hotel", "arrival_date_month", "meal", "country", "market_segment", "distribution_channel", "is_repeated_guest",
    "reserved_room_type", "deposit_type", "agent", "company", "customer_type",
]
FEATURES = 1 << 14
_YEAR, _LABEL = "arrival_date_year", "is_canceled"


def _magnitude(name: str) -> Column:
    """Sign and size of a number, in half powers of two; 'none' if it is missing or NaN."""
    value = F.col(name).cast("double")
    size = F.floor(2 * F.log2(F.abs(value) + 1)).cast("string")
    return F.when(~F.isnan(value), F.concat(F.when(value < 0, "-").otherwise(""), size))


def booking_features(bookings: DataFrame) -> DataFrame:
    """The bookings with one text column `known_<name>` for each value that the model uses."""
    made = {f"known_{c}": F.coalesce(_magnitude(c), F.lit("none")) for c in MEASURES}
    made |= {f"known_{c}": F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("none")) for c in CATEGORIES}
    return bookings.withColumns(made)


def split_by_year(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings of the years before the latest arrival year, and those of that year; rows without a year are in neither."""
    latest = bookings.agg(F.max(_YEAR)).first()[0]
    return bookings.where(F.col(_YEAR) < F.lit(latest)), bookings.where(F.col(_YEAR) == F.lit(latest))


def _spread(bookings: DataFrame) -> DataFrame:
    """What the model uses of the bookings, spread evenly over tasks, however often a key or row repeats.

    Bookings fill far more memory than their compressed files, and the regression
    keeps them all there, so one split of a file is too much for one task.
    """
    used = bookings.select(_LABEL, *MEASURES, *CATEGORIES, F.monotonically_increasing_id().alias("_row"))
    return used.hint("rebalance", "_row").drop("_row")


def fit_cancellations(bookings: DataFrame, regularisation: float = 0.003, passes: int = 25) -> PipelineModel:
    """Learn from all bookings whose is_canceled is 0 or 1.

    If either outcome is missing, every probability is the mean of is_canceled,
    or 0.5 without any booking.
    """
    known = bookings.where(F.col(_LABEL).isin(0, 1))
    share = known.agg(F.avg(_LABEL)).first()[0]
    if share in (None, 0.0, 1.0):
        constant = SQLTransformer(statement=f"SELECT *, {0.5 if share is None else share}D AS probability FROM __THIS__")
        return PipelineModel([constant])
    hasher = FeatureHasher(inputCols=[f"known_{c}" for c in [*MEASURES, *CATEGORIES]], outputCol="features", numFeatures=FEATURES)
    regression = LogisticRegression(labelCol=_LABEL, regParam=regularisation, maxIter=passes)
    rows = _spread(known).persist()
    try:
        return Pipeline(stages=[hasher, regression]).fit(booking_features(rows))
    finally:
        rows.unpersist()


def score_cancellations(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """(index, is_canceled, probability) for every booking, repeats included."""
    scored = model.transform(booking_features(bookings))
    found = F.col("probability")
    if scored.schema["probability"].dataType.typeName() != "double":
        found = vector_to_array(found)[1]
    return scored.select("index", _LABEL, found.alias("probability"))


def prediction_quality(scored: DataFrame, expected_share: float) -> DataFrame:
    """(n, roc_area, log_loss, log_loss_of_share) over the scored bookings whose outcome is known.

    The last column is the log loss of giving every booking `expected_share`.
    The ROC area is NULL unless both outcomes occur.
    """
    known = scored.where(F.col(_LABEL).isin(0, 1)).withColumn("label", F.col(_LABEL).cast("double"))

    def loss(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-F.log(F.when(F.col(_LABEL) == 1, p).otherwise(1 - p)))

    totals = known.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("outcomes"),
        loss(F.col("probability")).alias("log_loss"), loss(F.lit(float(expected_share))).alias("log_loss_of_share"),
    ).first()
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(known) if totals.outcomes == 2 else None
    row = (totals.n, area, totals.log_loss, totals.log_loss_of_share)
    return scored.sparkSession.createDataFrame([row], "n long, roc_area double, log_loss double, log_loss_of_share double")
