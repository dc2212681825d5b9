import math
from bisect import bisect_left, bisect_right

from hopscope.operators import sketches
from hopscope.queries import estimates
from hopscope.queries.shared_sql import FLOW_KEY, HAS_FLOW_KEY, ENRICHED_PACKETS_CTE
from hopscope.sources.tables import read_table, read_tables
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
)

EXACT_FLOW_COUNTS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT level, label, count(DISTINCT row({FLOW_KEY})) AS flows
FROM (
    SELECT *, unnest(['port', 'switch', 'network']) AS level,
           unnest([switch_name || '-eth' || port_number, switch_name, '*']) AS label
    FROM seen WHERE capture_direction = 'out' AND {HAS_FLOW_KEY} AND switch_name IS NOT NULL
)
GROUP BY ALL
"""
SENT_SIZES_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT switch_name, list(coalesce(total_length, 0)) AS sizes FROM seen WHERE capture_direction = 'out' GROUP BY ALL
"""


def assert_flow_counts_are_close(estimates_df, data_dir):
    exact_counts = {
        (row["level"], row["label"]): row["flows"]
        for row in run_duckdb_query(data_dir, EXACT_FLOW_COUNTS_SQL)
    }
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    assert all(
        abs(row.flow_estimate - exact_counts[row[:2]])
        <= max(2, 0.05 * exact_counts[row[:2]])
        for row in rows
    )


def test_approx_flow_counts_are_within_tolerance(spark, data_dir):
    assert_flow_counts_are_close(
        estimates.approx_flow_counts(spark, data_dir), data_dir
    )


def test_merges_sketches_from_overlapping_periods(spark, sample_dir):
    packets_df, *network_dfs = read_tables(
        spark, sample_dir, "packets", "ports", "switches"
    )
    early_df = sketches.flow_sketches(
        packets_df.filter("timestamp_seconds < 200"), *network_dfs
    )
    late_df = sketches.flow_sketches(
        packets_df.filter("timestamp_seconds > 100"), *network_dfs
    )
    assert_flow_counts_are_close(
        sketches.estimate_distinct_flows(early_df.union(late_df)), sample_dir
    )


def test_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    sizes = {}
    for row in read_stored_rows(data_dir, "packets"):
        for measure in ("total_length", "payload_length"):
            if row[measure] is not None:
                sizes.setdefault(
                    (row["capture_direction"], row["protocol"], measure), []
                ).append(row[measure])
    rows = estimates.approx_size_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*group, p) for group in sizes for p in sketches.PERCENTILES
    )
    for row in rows:
        values = sorted(sizes[row[:3]])
        min_rank = bisect_left(values, row.size_bytes) + 1
        max_rank = bisect_right(values, row.size_bytes)
        target_rank = row.percentile * len(values) / 100
        tolerance = 0.005 * len(values) + 1
        assert row.value_count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_sampled_traffic_is_within_five_standard_errors(spark, data_dir):
    sizes_by_switch = {
        row["switch_name"]: row["sizes"]
        for row in run_duckdb_query(data_dir, SENT_SIZES_SQL)
    }
    rows = estimates.sampled_switch_traffic(spark, data_dir).collect()
    assert sorted(row.switch_name for row in rows) == sorted(
        row["name"] for row in read_stored_rows(data_dir, "switches")
    )
    for row in rows:
        sizes = sizes_by_switch.get(row.switch_name, [])
        assert row.packet_estimate == 100 * row.sampled_count
        assert abs(row.packet_estimate - len(sizes)) <= 50 * math.sqrt(len(sizes)) + 500
        assert abs(row.bytes_estimate - sum(sizes)) <= 50 * math.hypot(
            *sizes
        ) + 500 * max(map(abs, sizes), default=0)


def test_sample_is_independent_of_partitioning_and_row_order(spark, sample_dir):
    packets_df = read_table(spark, sample_dir, "packets")
    sample = collect_rows(sketches.sample_packets(packets_df))
    assert 0.008 < len(sample) / packets_df.count() < 0.012
    assert_same_rows(
        sketches.sample_packets(
            packets_df.repartition(5).sortWithinPartitions("src_ip")
        ),
        sample,
    )
