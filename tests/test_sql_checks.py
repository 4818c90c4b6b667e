"""Every job with a SQL statement of its result is compared with it at sf0.01
and on the small tables with nulls, repeats and repeated keys."""

import importlib

import pytest

from tests.compare import assert_same_rows

MODULES = ["charts", "quality", "ingest", "channels", "regions", "approx", "channel_series", "requests", "survival"]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(f"trendstar.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield name, attr[:-4].lower()


CASES = sorted(_cases())


@pytest.mark.parametrize("module,job", CASES)
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, module, job, data):
    mod = importlib.import_module(f"trendstar.plans.{module}")
    root = f"{data_root}/{data}"
    assert_same_rows(getattr(mod, job)(spark, root), getattr(mod, job.upper() + "_SQL"), root) >= 0
