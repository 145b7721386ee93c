"""Predict shipment spoilage with a classifier trained on past inspection results."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lit, log1p

from frostline.functions import health
from frostline.functions.columns import all_not_null
from frostline.functions.times import hours_between, timestamp_literal
from frostline.operators.measures import max_measure, total
from frostline.plans.learning.training import DEFAULT_TRAIN_BEFORE, save_and_reload
from frostline.plans.shipments.exposure import (
    valid_temperature,
    aggregate_shipment_readings,
)
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY, SHIPMENTS, create_literal_df
from frostline.sources.warehouse import Warehouse

FEATURES = ["trip_hours", "degree_hours", "damp_hours", "high_risk_hours", "unobserved"]


def build_exposure_features(shipments: DataFrame, readings: DataFrame) -> DataFrame:
    """Build `FEATURES` per shipment, including log-scaled heat and humidity exposure.

    Per-reading averages are multiplied by trip duration, so the features are independent of the
    logger's sampling interval.
    """
    excess_temp = valid_temperature() - health.MEDIUM_RISK_TEMPERATURE_C
    exposure_cols = {
        "degree_hours": greatest(excess_temp, lit(0.0)),
        "damp_hours": (col("humidity_pct") > health.HIGH_RISK_HUMIDITY_PCT).cast("int"),
        "high_risk_hours": health.is_high_risk().cast("int"),
    }
    shipment_stats = aggregate_shipment_readings(
        shipments,
        readings.withColumns({"one": lit(1), **exposure_cols}),
        {
            "readings": total("one"),
            "last_reading_at": max_measure("event_timestamp"),
            **{name: total(name) for name in exposure_cols},
        },
    )
    elapsed = hours_between("dispatched_at", coalesce("arrived_at", "last_reading_at"))
    trip_hours = greatest(elapsed, lit(0.0))
    return shipments.join(shipment_stats, "shipment_id", "left").select(
        "shipment_id",
        "dispatched_at",
        "spoiled",
        log1p(trip_hours).alias("trip_hours"),
        *[
            log1p(expr(f"zeroifnull({name} / readings)") * trip_hours).alias(name)
            for name in exposure_cols
        ],
        isnull("readings").cast("double").alias("unobserved"),
    )


def train_classifier(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the inspected shipments.

    One synthetic example per class acts as a prior, so a model can be fitted even before the
    inspection data contains both classes.
    """
    examples = features.filter(all_not_null("spoiled")).select(
        *FEATURES, col("spoiled").cast("double").alias("label")
    )
    prior = create_literal_df(features.sparkSession, [(0.0,), (1.0,)], "label double")
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(examples.unionByName(prior, True).fillna(0.0))


def score_shipments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict `spoil_probability` for each shipment."""
    probability = vector_to_array(col("probability"))[1].alias("spoil_probability")
    return model.transform(features).select("shipment_id", probability)


def spoilage_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train on inspected shipments dispatched before `train_before` and score later shipments."""
    shipments = SHIPMENTS.read(spark, data_dir)
    readings = RAW_TELEMETRY.read(spark, data_dir)
    features = materialize(build_exposure_features(shipments, readings), "exposure")
    is_train = col("dispatched_at") < timestamp_literal(train_before)
    model_path = Warehouse(spark, out_dir).path("models/spoilage")
    model = save_and_reload(train_classifier(features.filter(is_train)), model_path)
    return score_shipments(model, features.filter(~is_train))
