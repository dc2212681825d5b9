"""Flow and flowlet queries."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import flowlets, flows
from hopscope.operators.network import get_outbound_packets
from hopscope.plans.lineage import fresh_path, write_table
from hopscope.queries.shared_sql import (
    FLOW_KEY,
    HAS_FLOW_KEY,
    ENRICHED_PACKETS_CTE,
    VOLUME_AGGS,
)
from hopscope.sources.tables import read_table, read_tables

# forwarded: outbound packets per switch and flow, with the gap since the previous packet and a port-change flag.
FORWARDED_PACKETS_CTE = f"""{ENRICHED_PACKETS_CTE},
forwarded AS (
    SELECT *, us - lag(us) OVER in_order AS gap, port_id <> lag(port_id) OVER in_order AS moved
    FROM once WHERE capture_direction = 'out' AND {HAS_FLOW_KEY} AND switch_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY switch_name, {FLOW_KEY} ORDER BY us, id)
)"""


def flowlet_marks(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = flowlets.GAP_SECONDS,
    exact: bool = False,
    per_switch: bool = False,
) -> DataFrame:
    """Return each flow's outbound packets with flowlet starts flagged, either across all hops or per switch."""
    packets = read_table(spark, data_dir, "packets")
    if per_switch:
        packets = get_outbound_packets(
            packets, *read_tables(spark, data_dir, "ports", "switches")
        )
    return flowlets.mark_flowlet_starts(
        packets, gap_seconds, exact, by=["switch_name"] if per_switch else []
    )


FLOWLET_MARKS_SQL = f"""
SELECT id, {FLOW_KEY}, timestamp_seconds,
       lag(timestamp_seconds) OVER (PARTITION BY {FLOW_KEY} ORDER BY timestamp_seconds, id) AS prev_ts,
       coalesce(timestamp_seconds - prev_ts > 0.05, true)::INT AS is_new_flowlet
FROM packets WHERE capture_direction = 'out' AND {HAS_FLOW_KEY}
"""


def switch_flowlets(
    spark: SparkSession, data_dir: str, gap_us: int = flowlets.GAP_US
) -> DataFrame:
    """Return one row per outbound flowlet at each switch."""
    return flowlets.compute_switch_flowlets(
        *read_tables(spark, data_dir, "packets", "ports", "switches"), gap_us
    )


SWITCH_FLOWLETS_SQL = f"""
WITH {FORWARDED_PACKETS_CTE}
SELECT switch_name, {FLOW_KEY}, flowlet_number, min(us) AS start_us, max(us) AS end_us, {VOLUME_AGGS},
       first(port_number ORDER BY us, id) AS port_number, count(DISTINCT port_id) AS port_count
FROM (
    SELECT *, 1 + count(*) FILTER (gap > 50000) OVER (PARTITION BY switch_name, {FLOW_KEY} ORDER BY us) AS flowlet_number
    FROM forwarded
)
GROUP BY switch_name, {FLOW_KEY}, flowlet_number
"""


def flowlet_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flowlet counts and sizes for seven gap thresholds from 1 ms to 1 s."""
    return flowlets.sweep_flowlet_gaps(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


FLOWLET_GAP_SWEEP_SQL = f"""
WITH {FORWARDED_PACKETS_CTE},
gaps AS (SELECT unnest([1000, 5000, 10000, 50000, 100000, 500000, 1000000])::BIGINT AS gap_us),
flowlets AS (
    SELECT gap_us, {VOLUME_AGGS}
    FROM (
        SELECT *, count(*) FILTER (gap > gap_us) OVER (PARTITION BY gap_us, switch_name, {FLOW_KEY} ORDER BY us) AS pauses
        FROM forwarded, gaps
    )
    GROUP BY gap_us, switch_name, {FLOW_KEY}, pauses
)
SELECT gap_us, count(packet_count) AS flowlet_count, count(*) FILTER (packet_count = 1) AS single_packet_count,
       max(packet_count) AS max_packets, max(total_bytes) AS max_bytes
FROM gaps LEFT JOIN flowlets USING (gap_us) GROUP BY gap_us
"""


def flowlet_path_changes(
    spark: SparkSession, data_dir: str, gap_us: int = flowlets.GAP_US
) -> DataFrame:
    """Count how often flows change egress port at each switch, both between and within flowlets."""
    return flowlets.count_flowlet_path_changes(
        *read_tables(spark, data_dir, "packets", "ports", "switches"), gap_us
    )


FLOWLET_PATH_CHANGES_SQL = f"""
WITH {FORWARDED_PACKETS_CTE}
SELECT switch_name, count(DISTINCT row({FLOW_KEY})) AS flow_count,
       count(DISTINCT row({FLOW_KEY})) FILTER (moved) AS moved_flow_count,
       count(*) FILTER (gap > 50000) AS pause_count,
       count(*) FILTER (moved AND gap > 50000) AS changes_at_pause,
       count(*) FILTER (moved AND gap <= 50000) AS changes_in_flowlet
FROM forwarded GROUP BY switch_name
"""


def flow_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_us: int = flows.IDLE_TIMEOUT_US,
    active_us: int = flows.ACTIVE_TIMEOUT_US,
) -> DataFrame:
    """Write a table of flow records. The idle timeout defaults to 15 s and the active timeout to 60 s."""
    records = flows.flow_records(
        *read_tables(spark, data_dir, "packets", "ports", "links"), idle_us, active_us
    )
    return write_table(records, output or fresh_path(spark, "flow-records"))


FLOW_RECORDS_SQL = f"""
WITH RECURSIVE {ENRICHED_PACKETS_CTE},
timed AS (SELECT *, us - lag(us) OVER (PARTITION BY {FLOW_KEY} ORDER BY us) AS gap FROM entered WHERE {HAS_FLOW_KEY}),
starts AS (
    SELECT {FLOW_KEY}, min(us) AS start_us FROM timed GROUP BY ALL
    UNION ALL
    SELECT {FLOW_KEY}, min(us) FROM starts JOIN timed USING ({FLOW_KEY})
    WHERE us > start_us + 60000000 OR (us > start_us AND gap > 15000000) GROUP BY ALL
)
SELECT {FLOW_KEY}, start_us, max(us) AS end_us, {VOLUME_AGGS}, coalesce(sum(payload_length), 0)::BIGINT AS payload_bytes
FROM (SELECT *, lead(start_us) OVER (PARTITION BY {FLOW_KEY} ORDER BY start_us) AS next_us FROM starts)
JOIN timed USING ({FLOW_KEY})
WHERE us >= start_us AND (us < next_us OR next_us IS NULL)
GROUP BY ALL
"""


def flow_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows into bidirectional conversations, with their duration and volume per direction."""
    return flows.aggregate_conversations(
        *read_tables(spark, data_dir, "packets", "ports", "links")
    )


FLOW_CONVERSATIONS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT if(ab, src_ip, dst_ip) AS a_ip, if(ab, src_l4_port, dst_l4_port) AS a_port,
       if(ab, dst_ip, src_ip) AS b_ip, if(ab, dst_l4_port, src_l4_port) AS b_port, protocol,
       count(*) FILTER (ab) AS packets_ab, count(*) FILTER (NOT ab) AS packets_ba,
       coalesce(sum(total_length) FILTER (ab), 0)::BIGINT AS bytes_ab,
       coalesce(sum(total_length) FILTER (NOT ab), 0)::BIGINT AS bytes_ba,
       min(us) AS start_us, max(us) - min(us) AS duration_us
FROM (SELECT *, src_ip < dst_ip OR (src_ip = dst_ip AND src_l4_port <= dst_l4_port) AS ab FROM entered WHERE {HAS_FLOW_KEY})
GROUP BY ALL
"""
