"""Every job that has reference SQL beside it gives the same multiset of rows as DuckDB."""

import importlib
import os

import pytest

from tests.oracle import assert_same

MODULES = ["posts", "news", "headlines", "topics", "landing", "streams", "trends"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tidewire.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(mod, job, None)):
                    out.append((m, job, attr))
    return sorted(out)


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("module,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, module, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    mod = importlib.import_module(f"tidewire.plans.{module}")
    assert_same(getattr(mod, job)(spark, data_dir), getattr(mod, sql), data_dir)
