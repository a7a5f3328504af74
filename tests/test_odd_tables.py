"""Every job with reference SQL, run on small made-up tables full of odd rows.

The rows are invented for the test: NULLs in every nullable column, NaN and
negative numbers, boundary values, junk pickup texts, repeated records, a hot
key, malformed CSV lines, labels other than 0 and 1, one-element arrays,
single-class runs and a run without predictions."""

import datetime as dt
import importlib
import math
import os
import random

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import norm_rows
from tripml.schema import TRIP_COLUMNS

PICKUPS = ["2013-01-06 00:00:00", "2013-03-10 02:30:00", " 2013-01-09 10:05:00 ", "2013-02-30 14:10:00",
           "2013-01-09 24:05:00", "01/15/2013 08:12", "", "NULL", None, "2013-01-12 12:00:00",
           "2013-01-07 23:59:59"]
DISTANCES = [2.0, 0.0, 100.0, 99.99, -1.0, math.nan, None, 9.5, 0.5, 30.0]
FARES = [10.0, 30.0, 30.01, 199.99, 200.0, 0.0, -5.0, math.nan, None, 52.0, 75.5]


def _trips(rng):
    rows = []
    for i in range(400):
        med = "HOT" if i % 3 == 0 else f"M{i % 17}"
        rows.append({
            "medallion": med, "hack_license": f"H{i % 5}",
            "pickup_datetime": rng.choice(PICKUPS), "dropoff_datetime": rng.choice([None, "2013-01-06 00:10:00"]),
            "trip_time_in_secs": rng.choice([None, 0, -3, 600, 4294966 % 2**31]),
            "trip_distance": rng.choice(DISTANCES),
            "pickup_longitude": rng.choice([None, 0.0, -73.98]), "pickup_latitude": rng.choice([None, 40.7]),
            "dropoff_longitude": rng.choice([None, -73.9]), "dropoff_latitude": rng.choice([None, 40.8]),
            "payment_type": rng.choice([None, "CRD", "crd", " CSH ", "Cash", ""]),
            "fare_amount": rng.choice(FARES), "surcharge": rng.choice([None, 0.5]),
            "mta_tax": 0.5, "tip_amount": rng.choice([None, 1.0]), "tolls_amount": 0.0,
            "total_amount": rng.choice([None, 12.0]),
        })
    rows += [rows[1]] * 5 + [rows[2]] * 2   # exact repeats
    changed = dict(rows[1], payment_type="DIS")
    rows.append(changed)                      # a corrected record with the same key
    df = pd.DataFrame(rows, columns=TRIP_COLUMNS)
    schema = pa.schema([
        (c, pa.int32() if c == "trip_time_in_secs" else pa.string() if c in (
            "medallion", "hack_license", "pickup_datetime", "dropoff_datetime", "payment_type") else pa.float64())
        for c in TRIP_COLUMNS])
    return pa.Table.from_pandas(df, schema=schema, preserve_index=False)


GOOD = ("M1,H1,2013-01-01 00:11:13,2013-01-01 00:14:42,209,0.32,-73.99,40.76,-73.99,40.78,CRD,4.00,0.50,0.50,"
        "0.80,0.00,5.80")


def _feed(rng):
    variants = [GOOD, GOOD.replace(",209,", ",12.5,"), GOOD.replace(",4.00,", ",$12.50,"),
                GOOD.replace(",CRD,", ',"CRD",'), GOOD.replace(",4.00,", ", 14.5 ,"), GOOD + ",x,y,z",
                "a,b,c", "", "medallion,hack_license,pickup_datetime", 'a,"b,c",d' + ",1" * 14,
                GOOD.replace("2013-01-01 00:11:13", "2013-02-30 00:00:00"), GOOD.replace(",0.32,", ",NaN,")]
    base = dt.datetime(2013, 1, 1, 0, 20)
    rows = []
    for i in range(120):
        line = rng.choice(variants)
        rows.append((i, f"trips-feed-{i % 4:02d}", base + dt.timedelta(minutes=rng.choice([0, 5, 70, 2000, 4000])), line))
    return pa.table({
        "msg_id": pa.array([r[0] for r in rows], pa.int64()), "source": [r[1] for r in rows],
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us")), "line": [r[3] for r in rows]})


def _predictions(rng):
    rows, pid = [], 0
    for run in [1, 2, 3, 4]:
        for i in range(80):
            label = rng.choice([0, 0, 0, 1, 2]) if run != 3 else 0
            m = rng.choice([-1.5, -0.0, 0.0, 0.7, 2.0, float("nan")] if run == 1 else [round(rng.gauss(label, 1), 1)])
            raw = [m] if run == 4 and i % 7 == 0 else [-m, m]
            prob = None if run == 2 else ([1 / (1 + math.exp(-m))] if i % 11 == 0 else
                                         [1 - 1 / (1 + math.exp(-m)), 1 / (1 + math.exp(-m))])
            pick = rng.choice(PICKUPS[:6] + ["2013-01-07 23:59:59"])
            rows.append((pid, run, "M", "H", pick if pick is not None else "x", label, raw, prob, float(m > 0)))
            pid += 1
    t = pa.table({
        "pred_id": pa.array([r[0] for r in rows], pa.int64()), "run_id": pa.array([r[1] for r in rows], pa.int64()),
        "medallion": [r[2] for r in rows], "hack_license": [r[3] for r in rows],
        "pickup_datetime": [r[4] for r in rows], "label": pa.array([r[5] for r in rows], pa.int32()),
        "raw_prediction": pa.array([r[6] for r in rows], pa.list_(pa.float64())),
        "probability": pa.array([r[7] for r in rows], pa.list_(pa.float64())),
        "prediction": pa.array([r[8] for r in rows], pa.float64())})
    runs = pa.table({
        "run_id": pa.array([1, 2, 3, 4, 5], pa.int64()), "experiment": ["a", "a", "a", "b", "b"],
        "model": ["Logistic Regression", "Support Vector Machine", "Gradient Boosting Trees",
                  "Logistic Regression", "Support Vector Machine"],
        "learner": ["logistic_regression", "linear_svm", "gradient_boosted_trees", "logistic_regression",
                    "linear_svm"],
        "max_iter": pa.array([100, 100, 20, 100, 100], pa.int32()),
        "seed": pa.array([None, None, 42, None, None], pa.int64()),
        "position": pa.array([1, 2, 3, 1, 2], pa.int32()),
        "training_time": [4.0, 9.0, 4.0, 3.0, 3.0],
        "started_at": pa.array([dt.datetime(2013, 4, 2)] * 5, pa.timestamp("us"))})
    return t, runs


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(20130110)
    folder = tmp_path_factory.mktemp("odd_tables")
    preds, runs = _predictions(rng)
    for name, table in [("taxi_trips", _trips(rng)), ("trip_feed", _feed(rng)),
                        ("model_predictions", preds), ("model_runs", runs)]:
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def _pairs():
    out = []
    for m in ["trips", "splits", "evaluation", "feed", "streams", "fleet"]:
        mod = importlib.import_module(f"tripml.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((m, attr[:-4].lower(), attr))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("module,name,attr", PAIRS, ids=[p[1] for p in PAIRS])
def test_odd_tables_match_reference_sql(spark, odd_dir, module, name, attr):
    mod = importlib.import_module(f"tripml.plans.{module}")
    con = duckdb.connect()
    for t in ["taxi_trips", "trip_feed", "model_runs", "model_predictions"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(odd_dir, t)}.parquet'")
    df = getattr(mod, name)(spark, odd_dir)
    cur = con.execute(getattr(mod, attr))
    assert df.columns == [d[0] for d in cur.description]
    assert norm_rows(df.collect()) == norm_rows(cur.fetchall())
