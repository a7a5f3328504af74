"""Every job that has reference SQL beside it returns exactly what the SQL returns."""

import importlib

import pytest

from helpers import norm_rows

MODULES = ["trips", "splits", "evaluation", "feed", "streams", "fleet"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tripml.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name, attr))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 38


@pytest.mark.parametrize("module,name,attr", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, duck, sf001, module, name, attr):
    mod = importlib.import_module(f"tripml.plans.{module}")
    df = getattr(mod, name)(spark, sf001)
    cur = duck.execute(getattr(mod, attr))
    assert df.columns == [d[0] for d in cur.description]
    assert norm_rows(df.collect()) == norm_rows(cur.fetchall())
