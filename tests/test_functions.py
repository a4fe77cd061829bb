import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import is_release, month_spine, round_to_minute, truncated_mean
from tidemark.functions.expressions import packed_hash, unpacked_hash

RELEASES = ["app@1.0.0", "@scope/pkg@0.1", "@1.0", "app@1", "app@.1"]
NOT_RELEASES = ["v1.2.0", "app@v1.0", "app@1.2.0-rc.1", "app@1.0+b5", "app@"]


def test_release_names(spark):
    rows = [(f"refs/tags/{n}", True) for n in RELEASES] + [(f"refs/tags/{n}", False) for n in NOT_RELEASES]
    rows.append(("refs/heads/app@1.0.0", False))
    df = spark.createDataFrame(rows, "ref_name string, expected boolean")
    got = df.select("expected", is_release().alias("got")).collect()
    assert all(r.expected == r.got for r in got)


def test_round_to_minute(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 14, 23, 59, 45),), (dt.datetime(2023, 1, 21, 12, 0, 29),), (None,)], "t timestamp_ntz"
    )
    got = [r.r for r in df.select(round_to_minute("t").alias("r")).collect()]
    assert got == [dt.datetime(2023, 1, 15, 0, 0), dt.datetime(2023, 1, 21, 12, 0), None]
    assert df.select(round_to_minute("t").alias("r")).schema["r"].dataType.typeName() == "timestamp_ntz"


def test_truncated_mean(spark):
    df = spark.createDataFrame([(-3, 2), (29, 6), (5, 0)], "s bigint, n bigint")
    assert [r.m for r in df.select(truncated_mean("s", "n").alias("m")).collect()] == [-1, 4, None]


def test_month_spine(spark):
    assert month_spine(spark, "2024-03-15").count() == 14
    first = month_spine(spark, "2024-01-01").orderBy("month_start").collect()
    assert len(first) == 13 and first[0].month_label == "January 2023" and first[-1].month_start == dt.date(2024, 1, 1)
    assert month_spine(spark, "2024-03-15").agg(F.max("month_start")).first()[0] == dt.date(2024, 4, 1)


def test_packed_hashes_differ_and_read_back(spark):
    # Hashes made up for this test, with texts that are none.
    texts = ["0" * 40, "12345678" * 5, "ABCDEF12" * 5, "", "c1", "6331", "\0" * 20, "0" * 40 + "\n", "é" * 10, None]
    packed = packed_hash("h")
    rows = spark.createDataFrame([(t,) for t in texts], "h string").select("h", packed.alias("p"), unpacked_hash(packed).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({r.p and bytes(r.p) for r in rows}) == len(texts)
    assert [len(r.p) for r in rows[:2]] == [20, 20]
