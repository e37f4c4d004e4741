import os

from pyspark.sql import functions as F

from loglens.plans.analytics import client_daily_traffic
from loglens.plans.profiles import current_profile, merge_daily_traffic, profile_from_daily


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merges_in_any_order_and_twice(spark, data_root, scratch):
    daily = client_daily_traffic(spark, os.path.join(data_root, "odd"))
    want = _rows(profile_from_daily(daily))
    store = os.path.join(scratch, "store")
    assert current_profile(spark, store).count() == 0
    late = daily.where(F.col("day") >= "2021-07-01")
    early = daily.where(F.col("day") < "2021-07-01")
    merge_daily_traffic(spark, store, late)
    merge_daily_traffic(spark, store, late)
    merge_daily_traffic(spark, store, daily)
    final = merge_daily_traffic(spark, store, early)
    assert _rows(final) == want
    assert _rows(current_profile(spark, store)) == want
