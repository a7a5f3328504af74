"""Writers for result tables."""

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists",
              partition_by=None) -> str:
    """Write a CSV folder with a header line; values are written unrounded.

    ``single_file`` coalesces to one part file and is meant for small,
    bounded tables such as one row per model; ``partition_by`` writes one
    sub-folder per value. By default an existing ``path`` is an error; pass
    ``mode='overwrite'`` to replace the output of an earlier run."""
    if single_file:
        df = df.coalesce(1)
    writer = df.write.mode(mode).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


RESULT_COLUMNS = ["model", "auc", "accuracy", "training_time"]


def write_results_csv(results: DataFrame, path: str, order_by: str = "position",
                      mode: str = "errorifexists") -> str:
    """Write a model comparison (one row per model) as one CSV file with the header
    model,auc,accuracy,training_time, in comparison order (``mode`` as in
    :func:`write_csv`)."""
    if order_by in results.columns:
        results = results.orderBy(order_by)
    return write_csv(results.select(*RESULT_COLUMNS), path, single_file=True, mode=mode)


def read_csv_with_header(spark, path: str, schema) -> DataFrame:
    """Read back a CSV folder written by :func:`write_csv`."""
    return spark.read.option("header", True).schema(schema).csv(path)
