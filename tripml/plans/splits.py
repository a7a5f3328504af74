"""Train/test split jobs over the prepared feature table."""

from pyspark.sql import DataFrame, SparkSession

from tripml.operators import split
from tripml.plans.sqlparts import PREPARED, SPLIT
from tripml.plans.trips import prepared_trips
from tripml.schema import PREPARED_COLUMNS

_PREP = ", ".join(PREPARED_COLUMNS)


def hash_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with an 80/20 split by a seeded MD5 bucket of the trip key."""
    return split.hash_split(prepared_trips(spark, tables_dir))


HASH_TRAIN_TEST_SPLIT_SQL = f"SELECT {_PREP}, {SPLIT} AS split FROM ({PREPARED})"


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with a seeded per-row random 80/20 split."""
    return split.random_split(prepared_trips(spark, tables_dir))


def split_leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys split across training and test by the per-row random split."""
    return split.split_leakage(split.random_split(prepared_trips(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows where each class sends exactly its first 80% (digest order) to training."""
    return split.stratified_split(prepared_trips(spark, tables_dir))


STRATIFIED_SPLIT_SQL = f"""
WITH p AS (SELECT {_PREP}, md5('42:' || medallion || '|' || hack_license || '|' || pickup_datetime) AS h
           FROM ({PREPARED})),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, medallion, hack_license, pickup_datetime,
                trip_distance, passenger_count, pickup_hour, pickup_dayofweek) AS rn,
             count(*) OVER (PARTITION BY label) AS n FROM p)
SELECT {_PREP}, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and shares of the training and test sets of the hash split."""
    return split.split_sizes(hash_train_test_split(spark, tables_dir))


SPLIT_SIZES_SQL = f"""
SELECT split, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT {SPLIT} AS split FROM ({PREPARED})) GROUP BY 1
"""


def class_distribution_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance inside the training and test sets of the hash split."""
    return split.class_distribution_by_split(hash_train_test_split(spark, tables_dir))


CLASS_DISTRIBUTION_BY_SPLIT_SQL = f"""
SELECT split, label, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct
FROM (SELECT {SPLIT} AS split, label FROM ({PREPARED})) GROUP BY 1, 2
"""
