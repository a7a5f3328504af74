"""Live scoring of ingested feed trips with a model fitted once in batch.

The fitted MLlib pipeline stages (vector assembly and the logistic
regression) are stateless transformers, so the same model scores a stream
micro-batch by micro-batch without refitting. Scored rows are appended to a
table through the file sink, exactly once per micro-batch.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.functions.scores import class_one
from tripml.operators.models import predict
from tripml.operators.prepare import prepare_trips
from tripml.streaming.feed import INGESTED_SCHEMA
from tripml.streaming.runner import run_available, stream_paths

SCORED_DDL = "msg_id bigint, label int, margin double, probability double, prediction int"


def score_trips(trips: DataFrame, model: Model) -> DataFrame:
    """msg_id, label, margin, probability and prediction of every valid trip
    with a readable pickup time."""
    prepared = prepare_trips(trips, keys=["msg_id"])
    preds = predict(model, prepared)
    margin = class_one("rawPrediction", preds.schema["rawPrediction"].dataType)
    return preds.select(
        "msg_id",
        "label",
        margin.alias("margin"),
        (1.0 / (1.0 + F.exp(-margin))).alias("probability"),
        F.when(margin > 0, 1).otherwise(0).alias("prediction"),
    )


def stream_scores(spark: SparkSession, trips_path: str, model: Model, base: str) -> DataFrame:
    """Score the ingested trips table as a stream; returns the scored table."""
    path, ckpt = stream_paths(base, "live_scores")
    trips = spark.readStream.schema(INGESTED_SCHEMA).parquet(trips_path)
    run_available(
        score_trips(trips, model).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", ckpt).option("path", path)
    )
    return spark.read.schema(SCORED_DDL).parquet(path)
