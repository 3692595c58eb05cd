"""The physical plans the jobs are meant to get: per-group limits before
the shuffle, top-n without a global sort, broadcast lookups, pruned scans,
and no Python evaluation outside the jobs that need it."""

from __future__ import annotations

import pytest

from tidewater.plans import event_time, keyed, people, text_batch, ticks, word_stream

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    text_batch.batch_word_count, text_batch.word_count_with_empty_token, text_batch.token_vocabulary,
    text_batch.word_count_per_file, text_batch.text_file_profile, text_batch.distinct_lines,
    people.person_city_full_join, people.person_age_lookup, keyed.top_n_per_key,
    word_stream.top_words_per_hour, word_stream.distinct_words_per_minute,
    event_time.event_time_window_summary, event_time.arrival_delay_quantiles, ticks.tick_sequence_gap_report,
])
def test_native_jobs_run_no_python(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_per_group_limits_use_window_group_limit(spark, sf001):
    for job in (keyed.first_n_per_key, keyed.top_n_per_key, text_batch.top_words_per_file,
                word_stream.top_words_per_hour):
        assert "WindowGroupLimit" in executed_plan(job(spark, sf001)), job.__name__


def test_global_limits_take_ordered(spark, sf001):
    for job in (keyed.first_n_rows, keyed.top_n_rows, text_batch.top_words_overall):
        plan = executed_plan(job(spark, sf001))
        assert "TakeOrderedAndProject" in plan, job.__name__


def test_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in executed_plan(people.person_age_lookup(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed_plan(text_batch.batch_word_count(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    plan = executed_plan(keyed.first_n_rows(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,k:int,v:string>" in plan


def test_sorted_partitions_do_not_shuffle(spark, sf001):
    plan = executed_plan(keyed.sorted_partitions(spark, sf001))
    assert "Exchange" not in plan and "Sort [" in plan


def test_lookup_reduction_hashes_instead_of_sorting(spark, sf001):
    from tidewater.plans.people import latest_ages
    plan = executed_plan(latest_ages(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
