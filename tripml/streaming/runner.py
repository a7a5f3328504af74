"""Helpers shared by the streaming jobs.

Streams run with ``availableNow`` triggers: each start processes everything
that has arrived and stops, and the next start resumes from the checkpoint.
Running aggregates are written by :class:`BatchVersions`, which stores each
micro-batch's updated rows under ``batch_id=<n>``. A replayed batch rewrites
its own folder, so output is exactly-once, and the current result is the latest
version of each key (:func:`latest_versions`), or the sum of its counts over all
batches (:func:`summed_counts`).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, name: str = None) -> StreamingQuery:
    """Start a stream that processes all available input, wait for it, and
    raise if it failed."""
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


SNAPSHOTS = "_snapshots"


class BatchVersions:
    """foreachBatch sink: each micro-batch's rows go to ``<path>/batch_id=<n>``.

    A batch replayed after a restart rewrites only the folder that the same
    batch of the same checkpointed query wrote before, which is what makes the
    output exactly-once. With ``keys`` and ``schema`` given, every
    ``snapshot_every`` batches the current row per key, as ``current`` reads it, is
    also written to ``<path>/_snapshots/through=<n>``, so reading the result touches
    one snapshot and the batches after it, however long the stream has run.
    ``of`` makes the rows to write from those of a batch."""

    def __init__(self, path: str, keys=None, schema: str = None, snapshot_every: int = 100, current=None, of=None):
        self.path = path
        self.keys = keys
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.current = current or latest_versions
        self.of = of or (lambda batch: batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.of(batch).write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        if self.keys and self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            # A replayed batch may have written its snapshot before; it must not read it.
            current = self.current(batch.sparkSession, self.path, self.keys, self.schema, before=batch_id)
            current.write.mode("overwrite").parquet(os.path.join(self.path, SNAPSHOTS, f"through={batch_id}"))


def _newest_snapshot(spark: SparkSession, path: str, schema: str, before: int | None):
    """(rows of the newest snapshot, or the newest before a batch, with their batch_id, its batch id), or (None, -1)."""
    snapshots = os.path.join(path, SNAPSHOTS)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(snapshots)
    if not hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path):
        return None, -1
    snaps = spark.read.schema(f"{schema}, through bigint").parquet(snapshots)
    if before is not None:
        snaps = snaps.where(F.col("through") < before)
    newest = snaps.agg(F.max("through")).first()[0]
    if newest is None:
        return None, -1
    rows = snaps.where(F.col("through") == newest).withColumnRenamed("through", "batch_id")
    return rows, newest


def _versions(spark: SparkSession, path: str, schema: str, before: int | None) -> DataFrame:
    """The newest snapshot, if any, and only the batch folders after it (partition pruning on batch_id)."""
    versions = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    snapshot, through = _newest_snapshot(spark, path, schema, before)
    if snapshot is None:
        return versions
    return versions.where(F.col("batch_id") > through).unionByName(snapshot)


def latest_versions(spark: SparkSession, path: str, keys, schema: str, before: int | None = None) -> DataFrame:
    """For each key, the row of the latest batch that updated it.

    ``schema`` is the DDL of the rows written (keys and values, without
    batch_id). Snapshots of the batch ``before`` and later ones are not read."""
    versions = _versions(spark, path, schema, before)
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed_counts(spark: SparkSession, path: str, keys, schema: str, before: int | None = None) -> DataFrame:
    """For each key, the sums of the counts that all batches wrote. Parameters as in :func:`latest_versions`."""
    versions = _versions(spark, path, schema, before)
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    return versions.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def stream_paths(base: str, name: str):
    """(output table folder, checkpoint folder) of one stream under a base folder."""
    return os.path.join(base, "tables", name), os.path.join(base, "checkpoints", name)
