"""Fare prediction from trip distance, pickup time and zones.

The model is a lookup table of median fares for trip segments at increasing levels of granularity.
A trip gets the median of the most specific segment with enough training data. Medians are robust to
outliers such as tenfold fares and implausible distances, and because they are computed exactly over
binned fares, training is deterministic.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import timestamp_literal
from meterlake.functions.values import all_of, is_finite
from meterlake.operators.joins import join_lookup
from meterlake.runtime import checkpoint
from meterlake.schemas import LINEAGE_COLUMNS, PICKUP_TIME_COLUMN, ROUTE_COLUMNS

# Ordered from coarse to fine. The first level has no features and covers all trips.
_FEATURE_LEVELS = (
    (),
    ("wide_band",),
    ("wide_band", "band"),
    ("wide_band", "band", "hour", "is_weekend"),
    ("wide_band", "band", "hour", "is_weekend", *ROUTE_COLUMNS),
)
_FEATURES = _FEATURE_LEVELS[-1]

# Log-scale bins: distance bands are about 5% and 50% wide, and fare bins are 0.5% wide.
_BAND_WIDTH = 0.05
_BANDS_PER_WIDE_BAND = 8
_FARE_STEP = 0.005


def filter_metered_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a finite, positive fare and distance."""
    metered_columns = ("fare_amount", "trip_distance")
    return trips.filter(
        all_of(is_finite(name) & (F.col(name) > 0) for name in metered_columns)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    band = F.floor(F.log("trip_distance") / _BAND_WIDTH)
    return trips.withColumns(
        {
            "band": band,
            "wide_band": F.floor(band / _BANDS_PER_WIDE_BAND),
            "hour": F.hour(PICKUP_TIME_COLUMN),
            "is_weekend": F.weekday(PICKUP_TIME_COLUMN) >= 5,
        }
    )


def fit_fare_model(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return each segment's ``depth`` (number of features), feature values and median ``fare``."""
    fare_bin = F.floor(F.log("fare_amount") / _FARE_STEP).alias("step")
    depth = F.lit(len(_FEATURES)) - F.bit_count(F.grouping_id())
    histogram = (
        _with_features(filter_metered_trips(trips))
        .groupBy(*_FEATURES, fare_bin)
        .count()
        .groupingSets(
            [[*level, "step"] for level in _FEATURE_LEVELS], *_FEATURES, "step"
        )
        .agg(depth.alias("depth"), F.sum("count").alias("trips"))
    )
    median_bin = F.percentile("step", 0.5, F.col("trips"))
    return (
        histogram.groupBy("depth", *_FEATURES)
        .agg(
            F.exp((median_bin + 0.5) * _FARE_STEP).alias("fare"),
            F.sum("trips").alias("trips"),
        )
        .filter((F.col("trips") >= min_trips) | (F.col("depth") == 0))
    )


def predict_fares(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_fare``. The model is scanned once per feature level, so materialize it first.

    A model trained on empty input predicts zero.
    """
    global_median = model.filter(F.col("depth") == 0).agg(F.max("fare")).first()[0]
    predictions = _with_features(trips).withColumn(
        "predicted_fare", F.lit(global_median or 0.0)
    )
    for join_keys in _FEATURE_LEVELS[1:]:
        fare_lookup = model.filter(F.col("depth") == len(join_keys)).select(
            *join_keys, "fare"
        )
        predictions = (
            join_lookup(predictions, fare_lookup, join_keys, "left")
            .withColumn("predicted_fare", F.coalesce("fare", "predicted_fare"))
            .drop("fare")
        )
    return predictions.select(*trips.columns, "predicted_fare")


def predict_holdout_fares(trips: DataFrame, holdout_start: dt.date) -> DataFrame:
    """Train on trips before ``holdout_start`` and return actual and predicted fares for the rest."""
    is_holdout = F.col(PICKUP_TIME_COLUMN) >= timestamp_literal(
        dt.datetime.combine(holdout_start, dt.time.min)
    )
    model = checkpoint(fit_fare_model(trips.filter(~is_holdout)))
    holdout_trips = filter_metered_trips(trips.filter(is_holdout))
    features = holdout_trips.select(
        *LINEAGE_COLUMNS,
        PICKUP_TIME_COLUMN,
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount"
    )
    return predict_fares(features, model).select(
        *LINEAGE_COLUMNS, "fare_amount", "predicted_fare"
    )
