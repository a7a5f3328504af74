"""Physical-plan checks: pushdown, pruning, no Python in batch jobs, no global windows."""

import re

import pytest

from tripml.operators.fleet import with_recent_traffic
from tripml.plans import evaluation, feed, splits, trips
from tripml.sources.tables import read_trips


def physical(df):
    """The formatted physical plan, with scan metadata (filters, schema) untruncated."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_validity_filter_reaches_the_scan(spark, sf001):
    plan = physical(trips.prepared_trips(spark, sf001))
    for pushed in ["GreaterThan(trip_distance,0.0)", "LessThan(trip_distance,100.0)",
                   "GreaterThan(fare_amount,0.0)", "LessThan(fare_amount,200.0)", "IsNotNull(pickup_datetime)"]:
        assert pushed in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(trips.cleaning_report(spark, sf001))
    assert "ReadSchema: struct<pickup_datetime:string,trip_distance:double,fare_amount:double>" in plan
    plan = physical(evaluation.auc_roc(spark, sf001))
    assert "struct<run_id:bigint,label:int,raw_prediction:array<double>>" in plan
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("probability" not in line for line in read_schemas)


@pytest.mark.parametrize("job", [
    trips.prepared_trips, trips.exact_duplicate_trips, splits.stratified_split, evaluation.auc_roc,
    evaluation.roc_curve_thinned, evaluation.precision_recall_curve, evaluation.compare_models,
    feed.parse_trip_feed_lines, feed.malformed_line_report, feed.feed_source_health,
])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = physical(job(spark, sf001))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in plan


@pytest.mark.parametrize("job", [evaluation.auc_roc, evaluation.roc_curve_thinned, splits.stratified_split])
def test_running_sums_have_no_single_partition_exchange(spark, sf001, job):
    assert "SinglePartition" not in physical(job(spark, sf001))


def test_looking_back_over_traffic_reads_every_second_once(spark, sf0001):
    rows = with_recent_traffic(read_trips(spark, sf0001))
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", rows._jdf.queryExecution().optimizedPlan().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
