"""Small hand-built inputs with known results: joins, lookups, ranking,
partitioning, unions and text sinks.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import joins, partitioning, ranking, words
from tidewater.plans.people import age_lookup
from tidewater.sources import text as text_io

COLUMNS = ["id", "name", "city"]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(1, "oda"), (2, "pim"), (3, "rue")], "id bigint, name string")


@pytest.fixture(scope="module")
def cities_gap(spark):
    return spark.createDataFrame([(1, "dunmoor"), (2, "eastfen"), (4, "galbay")], "id bigint, city string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_inner_join(spark, people):
    cities = spark.createDataFrame([(1, "dunmoor"), (2, "eastfen"), (3, "galbay")], "id bigint, city string")
    assert rows(joins.inner_join(people, cities, "id", COLUMNS)) == [
        (1, "oda", "dunmoor"), (2, "pim", "eastfen"), (3, "rue", "galbay")]


def test_outer_joins_print_null_text(people, cities_gap):
    assert rows(joins.left_join(people, cities_gap, "id", COLUMNS)) == [
        (1, "oda", "dunmoor"), (2, "pim", "eastfen"), (3, "rue", "null")]
    assert rows(joins.right_join(people, cities_gap, "id", COLUMNS)) == [
        (1, "oda", "dunmoor"), (2, "pim", "eastfen"), (4, "null", "galbay")]
    assert rows(joins.full_join(people, cities_gap, "id", COLUMNS)) == [
        (1, "oda", "dunmoor"), (2, "pim", "eastfen"), (3, "rue", "null"), (4, "null", "galbay")]


def test_matched_real_null_stays_null(spark, people):
    cities = spark.createDataFrame([(1, None), (1, "x")], "id bigint, city string")
    got = rows(joins.left_join(people, cities, "id", COLUMNS).fillna("<none>"))
    assert got == [(1, "oda", "<none>"), (1, "oda", "x"), (2, "pim", "null"), (3, "rue", "null")]


def test_cross_with_values(spark):
    left = spark.createDataFrame([("oda",), ("rue",)], "name string")
    assert rows(joins.cross_with_values(left, "n", [1, 2])) == [("oda", 1), ("oda", 2), ("rue", 1), ("rue", 2)]


def test_age_lookup_and_strict_mode(spark):
    ages = spark.createDataFrame(
        [("oda", 41, "2026-03-02 00:00:00"), ("pim", 52, "2026-03-02 00:00:00"), ("rue", 63, "2026-03-02 00:00:00"),
         ("rue", 30, "2026-03-01 00:00:00"), ("pim", None, "2026-03-02 00:00:00")],
        "name string, age int, updated_at string").withColumn("updated_at", F.to_timestamp("updated_at"))
    latest = joins.latest_per_key(ages, "name", "age", "updated_at")
    names = spark.createDataFrame([(1, "oda"), (2, "pim"), (3, "rue"), (4, "sol"), (5, None)], "id bigint, name string")
    got = {r.id: r.report for r in age_lookup(names, latest).collect()}
    assert got == {1: "oda,41", 2: "pim,52", 3: "rue,63", 4: "sol,null", 5: "null,null"}
    with pytest.raises(ValueError):
        age_lookup(names, latest, strict=True)
    age_lookup(names.where("id <= 3"), latest, strict=True).collect()


RANKED = [(1, 7, "fig"), (2, 5, "oat"), (3, 5, "elm"), (4, 9, "ash"), (5, 5, "yew"), (6, 7, "bay"), (7, 7, "ivy")]


@pytest.fixture(scope="module")
def ranked(spark):
    return spark.createDataFrame(RANKED, "seq bigint, k int, v string")


def test_first_n_and_per_group(ranked):
    assert [tuple(r) for r in ranking.first_n(ranked, 3, [F.col("seq")]).collect()] == RANKED[:3]
    per_key = ranking.first_n_per_group(ranked, 2, ["k"], [F.col("seq")])
    assert sorted((r.k, r.v) for r in per_key.collect()) == [(5, "elm"), (5, "oat"), (7, "bay"), (7, "fig"), (9, "ash")]
    by_value = ranking.first_n_per_group(ranked, 1, ["k"], [F.col("v").desc(), F.col("seq")])
    assert sorted((r.k, r.v) for r in by_value.collect()) == [(5, "yew"), (7, "ivy"), (9, "ash")]


def test_sort_partitions_and_top_n(ranked):
    order = [F.col("k").asc_nulls_first(), F.col("v").desc_nulls_last()]
    one = ranking.sort_partitions(ranked, order, num_partitions=1).orderBy("position").collect()
    assert [r.v for r in one] == ["yew", "oat", "elm", "ivy", "fig", "bay", "ash"]
    assert [r.position for r in one] == list(range(7))
    top = ranking.top_n(ranked, 4, order + [F.col("seq")]).collect()
    assert [(r.rank, r.v) for r in top] == [(1, "yew"), (2, "oat"), (3, "elm"), (4, "ivy")]


def test_hash_and_range_partition_skewed(spark):
    skewed = spark.createDataFrame([(k, f"row{i}") for i, k in enumerate(
        [k for k in range(10, 15) for _ in range(1 if k < 14 else 30)], 1)], "k int, v string")
    for placed in (partitioning.hash_partition(skewed, 3, "k"), partitioning.range_partition(skewed, 3, "k")):
        got = placed.collect()
        assert len(got) == 34
        by_key = {}
        for r in got:
            by_key.setdefault(r.k, set()).add(r.partition_id)
        assert all(len(p) == 1 for p in by_key.values())
    ranges = {}
    for r in partitioning.range_partition(skewed, 3, "k").collect():
        lo, hi = ranges.get(r.partition_id, (r.k, r.k))
        ranges[r.partition_id] = (min(lo, r.k), max(hi, r.k))
    spans = [ranges[p] for p in sorted(ranges)]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_custom_partition_routes_exactly(spark):
    values = spark.createDataFrame([(v,) for v in range(1, 7)], "value bigint")
    routed = partitioning.custom_partition(values, 2, F.pmod("value", F.lit(2)).cast("int")).collect()
    assert sorted(r.value for r in routed if r.partition_id == 0) == [2, 4, 6]
    assert sorted(r.value for r in routed if r.partition_id == 1) == [1, 3, 5]


def test_greetings_counts_and_delimited_sink(spark, tmp_path):
    lines = spark.createDataFrame([("green tea",), ("green hat",)], "line string")
    counts = words.word_count(lines)
    assert rows(counts) == [("green", 2), ("hat", 1), ("tea", 1)]
    out = str(tmp_path / "counts")
    text_io.write_delimited(counts, out, field_sep=" ", num_files=1)
    assert sorted(text_io.read_lines(spark, out).toPandas().line) == ["green 2", "hat 1", "tea 1"]


def test_delimited_sink_does_not_quote_and_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a\"b", None), ("", 2)], "w string, n int")
    out = str(tmp_path / "rows")
    text_io.write_delimited(df, out, field_sep=",")
    assert sorted(text_io.read_lines(spark, out).toPandas().line) == [",2", "a\"b,null"]


def test_render_tuple(spark):
    df = spark.createDataFrame([(1, "oda"), (2, None)], "id int, name string")
    assert sorted(r[0] for r in df.select(text_io.render_tuple("id", "name")).collect()) == ["(1,oda)", "(2,null)"]


def test_union_keeps_duplicates(spark, people):
    more = spark.createDataFrame([(1, "tavi"), (2, "una"), (3, "vero"), (1, "oda")], "id bigint, name string")
    assert people.unionByName(more).count() == 7
