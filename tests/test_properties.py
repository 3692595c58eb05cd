"""Laws of the jobs that have no single right answer: partition placement,
approximate counts and quantiles, heavy hitters; and Java split rules
checked against the JDK's rules written in plain Python.

Rows built here are made up for the tests; the tables come from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import re

import duckdb
import pytest
from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from tidewater.functions import text as tokens
from tidewater.plans import event_time, keyed, word_stream


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_hash_partition_law(spark, data_dir):
    got = keyed.hash_partition_rows(spark, data_dir, 4).collect()
    assert len(got) == len({r.seq for r in got}) == spark.read.parquet(f"{data_dir}/keyed_values.parquet").count()
    seen = {}
    for r in got:
        assert 0 <= r.partition_id < 4
        assert seen.setdefault(r.k, r.partition_id) == r.partition_id


def test_range_partition_law(spark, data_dir):
    got = keyed.range_partition_rows(spark, data_dir, 4).collect()
    spans, nulls = {}, set()
    for r in got:
        if r.k is None:
            nulls.add(r.partition_id)
            continue
        lo, hi = spans.get(r.partition_id, (r.k, r.k))
        spans[r.partition_id] = (min(lo, r.k), max(hi, r.k))
    ordered = [spans[p] for p in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    if nulls:
        assert len(nulls) == 1 and min(nulls) <= min(spans)


def test_sorted_partitions_law(spark, data_dir):
    got = keyed.sorted_partitions(spark, data_dir, num_partitions=3).collect()
    assert len({r.seq for r in got}) == len(got)
    parts = {}
    for r in got:
        parts.setdefault(r.partition_id, []).append(r)

    def key(r):
        return (r.k is not None, r.k if r.k is not None else 0)

    for rows in parts.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(len(rows)))
        for a, b in zip(rows, rows[1:]):
            assert key(a) <= key(b)
            if a.k == b.k and b.v is not None:
                assert a.v is not None and a.v.encode() >= b.v.encode()


def _exact_hourly(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW word_lines AS SELECT * FROM read_parquet('{data_dir}/word_lines.parquet')")
    sql = word_stream.WORDS_SQL + """
        SELECT date_trunc('hour', arrived_at) AS h, count(DISTINCT word), count(*) FROM tokens GROUP BY 1"""
    return {r[0].replace(tzinfo=None): (r[1], r[2]) for r in con.execute(sql).fetchall()}


def test_approx_distinct_within_bounds(spark, data_dir):
    exact = _exact_hourly(data_dir)
    got = word_stream.approx_distinct_words_per_hour(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        distinct, tokens_n = exact[r.window_start.replace(tzinfo=None)]
        assert r.tokens == tokens_n
        if distinct < 100:
            assert abs(r.approx_distinct - distinct) <= 5
        else:
            assert abs(r.approx_distinct - distinct) <= 0.05 * distinct


def test_heavy_hitters_bounds(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW word_lines AS SELECT * FROM read_parquet('{data_dir}/word_lines.parquet')")
    exact = dict(con.execute(word_stream.WORDS_SQL + "SELECT word, count(*) FROM tokens GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.word: r.approx_count for r in word_stream.approx_top_words(spark, data_dir).collect()}
    for word, count in exact.items():
        if count >= 0.002 * total:
            assert word in got
    for word, approx in got.items():
        assert exact[word] >= 0.001 * total
        assert abs(approx - exact[word]) <= 0.0005 * total


def test_delay_quantiles_rank_error(spark, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW timed_lines AS SELECT * FROM read_parquet('{data_dir}/timed_lines.parquet')")
    delays = {}
    for hour, delay in con.execute(event_time.PARSED_SQL + """
            SELECT date_trunc('hour', arrived_at), (epoch_us(arrived_at) // 1000) - e FROM valid""").fetchall():
        delays.setdefault(hour.replace(tzinfo=None), []).append(delay)
    for r in event_time.arrival_delay_quantiles(spark, data_dir).collect():
        values = sorted(delays[r.hour_start.replace(tzinfo=None)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            if n < 100:
                assert got == values[target - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def java_split(text: str, pattern: str) -> list[str]:
    """String.split(regex) of the JDK: trailing empty strings removed,
    an input without any match gives the input itself."""
    if text == "":
        return [""]
    pieces = re.split(pattern, text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


ALPHABET = st.sampled_from(list("ab É\t\n\x0b\f\r_,.9 漢"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_split_dialects_equal_java(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select(tokens.socket_tokens("s"), tokens.word_tokens("s"), tokens.words_with_empty("s")).collect()
    for s, (socket, word, empty) in zip(lines, got):
        assert socket == java_split(s, "[\t\n\x0b\f\r ]")
        assert word == java_split(s, "[^A-Za-z0-9_]+")
        assert empty == java_split(s.lower(), "[\t\n\x0b\f\r ]+")


def test_processing_clock_counts_each_token_twice(spark, data_root):
    data_dir = f"{data_root}/odd"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW word_lines AS SELECT * FROM read_parquet('{data_dir}/word_lines.parquet')")
    tokens_n = con.execute(word_stream.SOCKET_TOKENS_SQL + "SELECT count(*) FROM tokens").fetchone()[0]
    got = word_stream.processing_clock_word_count(spark, data_dir).collect()
    assert sum(r["count"] for r in got) == 2 * tokens_n
    for r in got:
        assert (r.window_end - r.window_start).total_seconds() == 2
        assert r.window_start.microsecond == 0


def test_heavy_hitters_on_built_rows(spark):
    from tidewater.operators.sketches import heavy_hitters
    rng = __import__("random").Random(3)
    # Made-up skewed tokens: one word holds a third, a few are frequent, a long tail, and nulls.
    words = ["hot"] * 3000 + ["warm"] * 400 + ["mild"] * 60 + [f"w{i}" for i in range(5000)] + [None] * 50
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    total = sum(1 for w in words if w is not None)
    exact = {}
    for w in words:
        if w is not None:
            exact[w] = exact.get(w, 0) + 1
    got = {r.item: r.approx_count for r in heavy_hitters(df, "word", support=0.01, error=0.004).collect()}
    for w, c in exact.items():
        if c >= 0.01 * total:
            assert w in got
    for w, c in got.items():
        assert exact[w] >= (0.01 - 0.004) * total and 0 <= exact[w] - c <= 0.004 * total


def test_delay_quantiles_exact_for_small_hours(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up hour with 7 records whose delays are known, one invalid line and a repeated record.
    for i, delay in enumerate([5, -3, 100, 7, 7, 2000, 0]):
        arrived = base + dt.timedelta(seconds=10 * i)
        rows.append((i, arrived, f"k,{int(arrived.timestamp() * 1000) - delay}"))
    rows.append((50, base, "k,"))
    rows.append(rows[0])
    lines = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp, line string")
    from tidewater.operators import event_time as et
    q = et.delay_quantiles(et.valid_records(lines)).first()
    values = sorted([5, 5, -3, 100, 7, 7, 2000, 0])
    assert q.n == 8
    assert [q.p50, q.p95, q.p99] == [values[math.ceil(p * 8) - 1] for p in (0.5, 0.95, 0.99)]


KEYS = st.one_of(st.none(), st.integers(min_value=-5, max_value=40))


@settings(max_examples=25, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=60), st.integers(min_value=1, max_value=6))
def test_partitioning_keeps_rows_and_groups_keys(spark, keys, n):
    from tidewater.operators import partitioning
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "seq int, k int")
    for placed in (partitioning.hash_partition(df, n, "k"),
                   partitioning.range_partition(df, n, F.col("k").asc_nulls_first())):
        got = placed.collect()
        assert sorted((r.seq, r.k) for r in got) == list(enumerate(keys))
        where = {}
        for r in got:
            assert 0 <= r.partition_id < n
            assert where.setdefault(r.k, r.partition_id) == r.partition_id
    spans = {}
    for r in partitioning.range_partition(df, n, F.col("k").asc_nulls_first()).collect():
        if r.k is not None:
            lo, hi = spans.get(r.partition_id, (r.k, r.k))
            spans[r.partition_id] = (min(lo, r.k), max(hi, r.k))
    ordered = [spans[p] for p in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d "])), min_size=1, max_size=30),
       st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "x"])),
                          st.one_of(st.none(), st.integers(0, 99)), st.integers(0, 3)), max_size=30))
def test_lookup_never_multiplies_rows(spark, names, ages):
    import datetime as dt
    from tidewater.operators.joins import latest_per_key
    from tidewater.plans.people import age_lookup
    persons = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, name string")
    table = spark.createDataFrame(
        [(n, a, dt.datetime(2026, 3, 2, t, tzinfo=dt.timezone.utc)) for n, a, t in ages] or [(None, None, None)],
        "name string, age int, updated_at timestamp")
    got = age_lookup(persons, latest_per_key(table, "name", "age", "updated_at")).collect()
    assert sorted(r.id for r in got) == list(range(len(names)))
    for r in got:
        rows = [(t, a) for n, a, t in ages if n is not None and n == r.name]
        if not rows:
            assert r.age is None
        else:
            latest = max(t for t, _ in rows)
            candidates = [a for t, a in rows if t == latest and a is not None]
            assert r.age == (max(candidates) if candidates else None)
