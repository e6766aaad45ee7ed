"""Readers, writers and stored tables: exact round trips in fresh folders."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tierflow.sources import store
from tierflow.sources.schemas import parse_columns
from tierflow.streaming import jobs

SCHEMA = parse_columns("id bigint, note string, ts timestamp_ntz, day date, amount decimal(18,6)")


def test_merge_into_is_idempotent(spark):
    path = f"{tempfile.mkdtemp(prefix='merge-')}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k bigint, v string")
    second = spark.createDataFrame([(2, "B"), (4, "d")], "k bigint, v string")
    for batch in (first, second, second):
        store.merge_into(batch, path, ["k"], buckets=4)
    got = sorted(map(tuple, store.read_merged(spark, path).select("k", "v").collect()))
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_merges_rewrite_only_the_months_they_touch(spark):
    path, kind = f"{tempfile.mkdtemp(prefix='merge-')}/t", "k bigint, day date, v string"
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    store.merge_into(spark.createDataFrame([(1, jan, "a"), (2, feb, "b"), (3, None, "c")], kind), path, ["k"], 1, "day")
    before = store._manifest(spark, path)["parts"]
    store.merge_into(spark.createDataFrame([(2, feb, "B"), (4, feb, "d")], kind), path, ["k"], 1, "day")
    after = store._manifest(spark, path)["parts"]
    assert [name for name in after if after[name] != before[name]] == [f"{store.PART}=2025-02-0"]
    assert sorted(map(tuple, store.read_merged(spark, path).collect())) == [
        (1, jan, "a"), (2, feb, "B"), (3, None, "c"), (4, feb, "d")]
    with pytest.raises(ValueError):
        store.merge_into(spark.createDataFrame([(1, jan, "a")], kind), path, ["k"], 1)


def test_merges_write_only_what_they_bring(spark, tmp_path):
    path = tmp_path / "t"
    written = lambda: {f: spark.read.parquet(str(f)).count() for f in path.glob("v-*")}
    store.merge_into(spark.range(1000).selectExpr("id AS k", "0 AS v"), str(path), ["k"], 2, most_folders=3)
    first = written()
    for v in (1, 2):
        batch = spark.createDataFrame([(5, v), (5, v), (None, v), (1000 + v, v)], "k bigint, v int")
        store.merge_into(batch, str(path), ["k"], 2, most_folders=3)
    assert sorted(written().values()) == [4, 4, 1000] and first.items() <= written().items()
    for _ in range(2):  # parts in more than three folders become one
        store.merge_into(spark.range(1000).selectExpr("id AS k", "3 AS v"), str(path), ["k"], 2, most_folders=3)
    assert max(map(len, store._manifest(spark, str(path))["parts"].values())) <= 3
    found = {r.k: r.v for r in store.read_merged(spark, str(path)).collect()}
    assert found == {**dict.fromkeys(range(1000), 3), None: 2, 1001: 1, 1002: 2}
    assert store.read_merged(spark, str(path)).count() == len(found)


def test_streamed_tables_have_few_files(spark, tmp_path):
    spark.range(0, 400, 1, 8).selectExpr("id AS k").write.parquet(str(tmp_path / "landing"))
    rows = spark.readStream.schema("k bigint").parquet(str(tmp_path / "landing"))
    jobs.start_keyed_table(rows.groupBy("k").count(), str(tmp_path / "t"), ["k"], str(tmp_path / "chk"), True, buckets=8).awaitTermination()
    assert len(list((tmp_path / "t").glob("v-*/*/*.parquet"))) == 8  # one a part, not one for each task and part
    assert store.read_merged(spark, str(tmp_path / "t")).count() == 400


def test_stored_tables_change_together(spark):
    path = f"{tempfile.mkdtemp(prefix='set-')}/t"
    kind = "k bigint, v string"
    tables = store.StoredTables(spark, path)
    assert tables.append("log", spark.createDataFrame([], kind), "k").count() == 0
    for n in range(4):
        added = tables.append("log", spark.createDataFrame([(1, f"a{n}"), (n, "b")], kind), "k", most_folders=2)
        assert added.count() == 2
    tables.replace("last", spark.createDataFrame([(1, "x"), (2, "y")], kind), "k")
    assert store.StoredTables(spark, path).batches == []  # nothing shows before the commit
    tables.commit(7)
    tables.replace("last", spark.createDataFrame([(2, "z")], kind), "k", [1, 2])  # never committed
    back = store.StoredTables(spark, path)
    assert back.batches == [7] and back.read("log").count() == 8
    assert sorted(r.v for r in back.read("log", parts=[1]).collect()) == ["a0", "a1", "a2", "a3", "b"]
    assert sorted(map(tuple, back.read("last").collect())) == [(1, "x"), (2, "y")]
    assert [tuple(r) for r in tables.read("last").collect()] == [(2, "z")]


def test_publish_switches_whole_table(spark):
    path = f"{tempfile.mkdtemp(prefix='pub-')}/dash"
    store.publish(spark.range(3), path)
    store.publish(spark.range(5).withColumn("x", F.lit(1)), path)
    back = store.read_published(spark, path)
    assert back.count() == 5 and back.columns == ["id", "x"]
