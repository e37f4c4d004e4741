import gzip
import os

import pytest

from loglens.sources.lines import read_lines, visible_lines


def test_read_lines_endings_bom_gzip_hidden(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(b"\xef\xbb\xbfa\r\nb\rc\n\nd\xff")
    with gzip.open(os.path.join(folder, "b.log.gz"), "wb") as f:
        f.write(b"zipped\n")
    for hidden in ("_x", ".y"):
        with open(os.path.join(folder, hidden), "wb") as f:
            f.write(b"hidden\n")
    got = sorted(r.line for r in read_lines(spark, folder).collect())
    assert got == sorted(["a", "b", "c", "", "d�", "zipped"])


def test_visible_lines_dedup_and_hidden(spark):
    rows = [
        ("logs/a/2021/01/01/x.log", 0, "l1"),
        ("logs/a/2021/01/01/x.log", 0, "l1"),
        ("logs/a/2021/01/01/x.log", 3, "l1"),
        ("logs/a/2021/01/01/_x.log", 0, "tmp"),
        ("logs/a/2021/01/01/.x.swp", 0, "swap"),
        ("logs/_a/2021/01/01/y.log", 0, "dir with underscore is fine"),
    ]
    df = spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")
    got = sorted(tuple(r) for r in visible_lines(df).collect())
    assert got == [
        ("logs/_a/2021/01/01/y.log", 0, "dir with underscore is fine"),
        ("logs/a/2021/01/01/x.log", 0, "l1"),
        ("logs/a/2021/01/01/x.log", 3, "l1"),
    ]
