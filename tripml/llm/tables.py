"""What the corpus operators share: reading tables and cutting lineage."""

import os

from pyspark.sql import DataFrame, SparkSession

from tripml.storage import checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there.

    A lost executor loses none of them, and later steps do not compute them again."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
