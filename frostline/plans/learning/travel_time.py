"""Travel time model that learns multiplicative adjustments to the route table's planned hours."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    floor,
    hour,
    ln,
    log2,
    stddev_pop,
    when,
)

from frostline.functions.times import hours_between, timestamp_literal
from frostline.plans.learning.training import DEFAULT_TRAIN_BEFORE, save_and_reload
from frostline.plans.shipments.assumptions import LANE, planned_hours
from frostline.sources.tables import ROUTE_DISTANCES, SHIPMENTS, create_literal_df
from frostline.sources.warehouse import Warehouse

FEATURES = ["from_place", "to_place", "time_of_day", "trip_length", "unplanned_lane"]
_NUM_HASH_FEATURES = 2**15
# Prior strength: shrink each coefficient as if this many extra trips had shown no effect.
_PRIOR_TRIPS = 2.0


def build_trip_features(shipments: DataFrame, routes: DataFrame) -> DataFrame:
    """Add `planned_hours`, the `FEATURES` known at dispatch, and the `base_hours` the model scales.

    A lane without valid planned hours uses a one-hour baseline and a lane-level feature instead of
    the origin and destination features, whose small effects it would otherwise dominate.
    """
    hours = col("planned_hours")
    has_plan = hours.isNotNull() & (hours > 0)
    length_bucket = when(has_plan, floor(log2(hours)).cast("string")).otherwise(
        "unplanned"
    )
    return shipments.join(planned_hours(routes), LANE, "left").withColumns(
        {
            "base_hours": when(has_plan, hours).otherwise(1.0),
            "from_place": when(has_plan, col("origin")),
            "to_place": when(has_plan, col("destination")),
            "time_of_day": floor(hour("dispatched_at") / 3).cast("string"),
            "trip_length": length_bucket,
            "unplanned_lane": when(~has_plan, concat_ws(" > ", *LANE)),
        }
    )


def train_travel_times(trips: DataFrame) -> PipelineModel:
    """Fit a ridge regression to log(actual hours / base hours) on completed trips."""
    ratio = hours_between("dispatched_at", "arrived_at") / col("base_hours")
    completed_trips = trips.filter("arrived_at > dispatched_at")
    train_df = completed_trips.select(*FEATURES, ln(ratio).alias("label"))
    [(row_count, label_stddev)] = train_df.agg(
        count("*"), stddev_pop("label")
    ).collect()
    if not row_count:
        fallback_df = create_literal_df(trips.sparkSession, [(0.0,)], "label double")
        train_df = train_df.unionByName(fallback_df, allowMissingColumns=True)
    # Spark's regParam is per training example and relative to the label's standard deviation.
    reg_param = _PRIOR_TRIPS * label_stddev / row_count if row_count else 0.0
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LinearRegression(
            regParam=reg_param, standardization=False, solver="l-bfgs", tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_travel_times(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return `planned_hours` and `predicted_hours` per shipment. Predictions are always positive."""
    predicted_hours = expr("base_hours * exp(prediction)").alias("predicted_hours")
    return model.transform(trips).select(
        "shipment_id", "planned_hours", predicted_hours
    )


def travel_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train on arrivals before `train_before` and predict hours for trips dispatched since then."""
    trips = build_trip_features(
        SHIPMENTS.read(spark, data_dir), ROUTE_DISTANCES.read(spark, data_dir)
    )
    cutoff = timestamp_literal(train_before)
    path = Warehouse(spark, out_dir).path("models/travel_time")
    model = save_and_reload(
        train_travel_times(trips.filter(col("arrived_at") < cutoff)), path
    )
    return predict_travel_times(model, trips.filter(col("dispatched_at") >= cutoff))
