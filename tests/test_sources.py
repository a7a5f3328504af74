"""CSV readers and writers, by round trip through a scratch folder."""

import os

from pyspark.sql import functions as F

from helpers import norm_rows
from tripml.schema import TRIPS
from tripml.sources.sinks import RESULT_COLUMNS, read_csv_with_header, write_results_csv
from tripml.sources.tables import read_trip_lines, read_trips, read_trips_csv

GOOD = ("M1,H1,2013-01-01 00:11:13,2013-01-01 00:14:42,209,0.32,-73.99,40.76,-73.99,40.78,CRD,4.0,0.5,0.5,"
        "0.8,0.0,5.8")


def test_trips_round_trip_through_csv(spark, sf001, scratch):
    trips = read_trips(spark, sf001)
    # An empty text field reads back as NULL, as every empty CSV field does.
    want = trips.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                          if f.dataType.typeName() == "string" else F.col(f.name)
                          for f in TRIPS.fields]).collect()
    path = os.path.join(scratch, "trips_csv")
    trips.write.csv(path, header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = read_trips_csv(spark, path).collect()
    assert norm_rows(got) == norm_rows(want)


def test_malformed_csv_lines_become_nulls(spark, scratch):
    # Made-up raw lines: a header, a non-integer duration, a short line, a long line and a blank line.
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w") as f:
        f.write("medallion,hack_license,pickup_datetime\n")
        f.write(GOOD.replace(",209,", ",12.5,") + "\n")
        f.write("M2,H2,2013-01-01 00:00:00\n")
        f.write(GOOD + ",extra,fields\n")
        f.write("\n")
    rows = read_trips_csv(spark, path).collect()
    assert len(rows) == 4
    by_med = {r.medallion: r for r in rows}
    assert by_med["medallion"].trip_distance is None
    assert by_med["M2"].trip_time_in_secs is None and by_med["M2"].total_amount is None
    assert len(TRIPS.fields) == len(rows[0])
    lines = read_trip_lines(spark, path).collect()
    assert len(lines) == 5


def test_results_csv_round_trip(spark, scratch):
    results = spark.createDataFrame(
        [("Support Vector Machine", 2, 0.9828523, 0.991379, 8.139),
         ("Logistic Regression", 1, 0.98286231, 0.9913990000000001, 4.218)],
        "model string, position int, auc double, accuracy double, training_time double")
    path = write_results_csv(results, os.path.join(scratch, "results"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as f:
        lines = f.read().splitlines()
    assert lines[0] == ",".join(RESULT_COLUMNS)
    assert lines[1].startswith("Logistic Regression,")
    back = read_csv_with_header(spark, path, "model string, auc double, accuracy double, training_time double")
    assert norm_rows(back.collect(), digits=17) == norm_rows(results.select(*RESULT_COLUMNS).collect(), digits=17)


def test_existing_output_is_kept_unless_replacement_is_asked(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    first = spark.createDataFrame([("A", 1, 0.5, 0.5, 1.0)],
                                  "model string, position int, auc double, accuracy double, training_time double")
    second = spark.createDataFrame([("B", 1, 0.7, 0.6, 2.0)], first.schema)
    path = write_results_csv(first, os.path.join(scratch, "again"))
    with pytest.raises(AnalysisException):
        write_results_csv(second, path)
    write_results_csv(second, path, mode="overwrite")
    back = read_csv_with_header(spark, path, "model string, auc double, accuracy double, training_time double")
    assert [r.model for r in back.collect()] == ["B"]
