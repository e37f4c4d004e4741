"""The merged log against DuckDB SQL, and the files that it is written to."""

import glob
import os

import pytest

from loglens.plans import merged
from oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_in_time_order(spark, data_root, scratch, scale):
    tables_dir, out = os.path.join(data_root, scale), os.path.join(scratch, "log")
    job = merged.merged_site_log(spark, tables_dir, out)
    con = duck(tables_dir)
    assert_same(job, con, merged.MERGED_LOG_SQL)
    written = b"".join(open(path, "rb").read() for path in sorted(glob.glob(f"{out}/part-*")))
    lines = con.execute(f"SELECT line FROM ({merged.MERGED_LOG_SQL}) ORDER BY position").fetchall()
    assert written.decode().split("\n")[:-1] == [line for line, in lines]
    untimed = con.execute(f"SELECT count(*) FROM ({merged.LOG_SQL}) WHERE event_time IS NULL").fetchone()[0]
    assert spark.read.parquet(f"{out}_quarantine").count() == untimed


def test_times_in_any_session_zone(spark):
    # A made-up line; the address is from a documentation range.
    line = '192.0.2.1 - - [27/Mar/2021:22:30:05 -0700] "GET /[a] HTTP/1.1" 200  1'
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", other)
            df = spark.createDataFrame([(line,)], "line string").selectExpr("line", "timestamp_seconds(1616909405) AS t")
            assert df.select(merged.line_in_utc(df.line, df.t)).first()[0] == line.replace("27/Mar/2021:22:30:05 -0700", "28/Mar/2021:05:30:05 +0000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
