"""Test that skew-handling operators that split a hot key exactly match a plain window over that key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from hopscope.functions.arithmetic import floor_div
from hopscope.operators.flowlets import sweep_flowlet_gaps, mark_flowlet_starts
from hopscope.operators.flows import flow_records
from hopscope.plans.crowding import detect_hot_keys
from hopscope.plans.matching import with_nearest_events
from hopscope.plans.ordered import with_lag, with_running_sums
from hopscope.queries.flows import FLOWLET_GAP_SWEEP_SQL, FLOWLET_MARKS_SQL
from hopscope.queries.tcp import LINK_LOSS_AND_DELAY_SQL, SWITCH_QUEUE_DELAY_SQL
from hopscope.sources.tables import read_table, read_tables
from tests.support.tables import (
    assert_same_rows,
    packet,
    collect_rows,
    run_duckdb_query,
    make_table_df,
)


def in_order():
    return Window.partitionBy("key").orderBy("us", "id")


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice([0, 0, 0, 1, n]),
            rng.randint(-300, 300),
            rng.choice([None, -1, 5]),
            rng.random() < 0.2,
        )
        for n in range(600)
    ]
    return spark.createDataFrame(
        rows, "id long, key long, us long, value long, is_event boolean"
    )


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_lag_matches_plain_window(events, width):
    result = with_lag(
        events, ["key"], ["us", "id"], floor_div(col("us"), width), "value", "previous"
    )
    assert_same_rows(
        result,
        collect_rows(events.withColumn("previous", lag("value").over(in_order()))),
    )


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_running_sums_match_plain_window(events, width):
    result = with_running_sums(
        events, ["key"], ["us", "id"], floor_div(col("us"), width), {"ids": col("id")}
    )
    window_cols = {
        "ids_so_far": F.sum("id").over(in_order()),
        "ids_overall": F.sum("id").over(Window.partitionBy("key")),
    }
    assert_same_rows(result, collect_rows(events.withColumns(window_cols)))


@pytest.mark.parametrize("reach, width", [(0, 5), (12, 5), (12, 100)])
@pytest.mark.parametrize("has_crowd", [False, True])
def test_nearest_events_match_plain_window(events, reach, width, has_crowd):
    time_window = Window.partitionBy("key").orderBy("us")
    event_us = when(col("is_event"), col("us"))
    window_cols = {
        "earlier_us": F.max(event_us).over(time_window.rangeBetween(-reach, 0)),
        "later_us": F.min(event_us).over(time_window.rangeBetween(0, reach)),
    }
    expected = collect_rows(
        events.withColumns(window_cols)
        .filter("NOT is_event")
        .withColumn("weight", lit(1))
    )
    is_hot_key = col("key") == 0 if has_crowd else None
    assert_same_rows(
        with_nearest_events(events, ["key"], reach, width, is_hot_key), expected
    )


def test_detect_hot_keys_flags_only_frequent_keys(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert df.filter(detect_hot_keys(df, ["key"])).distinct().collect() == [(-1,)]
    assert detect_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_flowlet_marks_with_skewed_timestamps(spark, awkward_dir):
    result = mark_flowlet_starts(
        read_table(spark, awkward_dir, "packets"), crowded_rows=3
    )
    assert_same_rows(result, run_duckdb_query(awkward_dir, FLOWLET_MARKS_SQL))


@pytest.mark.parametrize("slice_us", [700, 300_000])
def test_gap_sweep_with_skewed_flows(spark, sample_dir, slice_us):
    tables = read_tables(spark, sample_dir, "packets", "ports", "switches")
    result = sweep_flowlet_gaps(*tables, crowded_rows=20, slice_us=slice_us)
    assert_same_rows(result, run_duckdb_query(sample_dir, FLOWLET_GAP_SWEEP_SQL))


@pytest.mark.parametrize("idle_us, active_us", [(9, 20), (9, 3), (0, 0)])
def test_flow_records_with_many_consecutive_timeouts(
    spark, awkward_dir, idle_us, active_us
):
    times = sorted(random.Random(5).choices(range(-500, 500), k=500))
    records = []
    for us in times:
        if (
            not records
            or us - records[-1][-1] > idle_us
            or us - records[-1][0] > active_us
        ):
            records.append([])
        records[-1].append(us)
    packets = make_table_df(
        spark, "packets", [packet(1, "in", timestamp_seconds=us / 1e6) for us in times]
    )
    result = flow_records(
        packets, *read_tables(spark, awkward_dir, "ports", "links"), idle_us, active_us
    )
    expected = [(record[0], record[-1], len(record)) for record in records]
    assert (
        sorted(result.select("start_us", "end_us", "packet_count").collect())
        == expected
    )


@pytest.mark.parametrize("crowded_rows", [20, 10**6])
def test_gap_sweep_scales_partitions_with_flowlet_count(
    spark, sample_dir, monkeypatch, crowded_rows
):
    tables = read_tables(spark, sample_dir, "packets", "ports", "switches")
    max_flowlets = 7 * tables[0].filter("capture_direction = 'out'").count()
    num_partitions = spark.sparkContext.defaultParallelism + 11
    monkeypatch.setattr(
        "hopscope.plans.crowding.ROWS_PER_TASK", max_flowlets // num_partitions + 1
    )
    result = sweep_flowlet_gaps(*tables, crowded_rows=crowded_rows)
    assert (
        f", {num_partitions}), REPARTITION_BY_NUM"
        in result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result, run_duckdb_query(sample_dir, FLOWLET_GAP_SWEEP_SQL))
