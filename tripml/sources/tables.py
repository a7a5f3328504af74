"""Readers for trip tables, raw CSV trip files and CSV line feeds."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.schema import TRIPS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``<name>.parquet`` from a folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """One Parquet table as a stream of its files, be it a folder of part files or a single file.

    A file source reads folders only, so a single file is picked by name from the one around it."""
    path = table_path(tables_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with the declared 17-column schema, in file order."""
    return read_table(spark, tables_dir, "taxi_trips").select(
        *[F.col(f.name).cast(f.dataType) for f in TRIPS.fields]
    )


def read_trips_csv(spark: SparkSession, path: str, schema=TRIPS) -> DataFrame:
    """Headerless CSV files read by position with Spark's CSV reader.

    Nothing is inferred; bad fields become NULL (PERMISSIVE), extra fields are
    dropped and a header line counts as a data row, as with any raw feed dump."""
    return spark.read.csv(path, schema=schema, header=False, mode="PERMISSIVE")


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV text files as one row per line (column ``line``), for the
    structural checks and the field grammar of :mod:`tripml.functions.csvline`
    (see :func:`tripml.operators.feed.parse_feed_lines`)."""
    return spark.read.text(path).withColumnRenamed("value", "line")

