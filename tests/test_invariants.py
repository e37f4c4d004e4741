"""Laws that hold between jobs, and properties of their plans."""

import os

import pytest
from loglens.plans import analytics
from loglens.plans.inputs import log


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize(
    "job", [ analytics.hits_per_day, analytics.client_daily_traffic]
)
def test_core_plans_stay_in_the_jvm(spark, tables_dir, job):
    df = job(spark, tables_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "isFinalPlan=true" in plan and "*(" in plan
