"""Traffic volume queries by address, switch, protocol and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import traffic
from hopscope.queries.shared_sql import (
    TOTAL_BYTES_AGG,
    FLOW_KEY,
    HAS_FLOW_KEY,
    ENRICHED_PACKETS_CTE,
    VOLUME_AGGS,
)
from hopscope.sources.store import Store
from hopscope.sources.tables import read_table, read_tables


def top_talkers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` source addresses and top ``k`` destination addresses by packet count."""
    return traffic.top_talkers(read_table(spark, data_dir, "packets"), k)


TOP_TALKERS_SQL = f"""
SELECT role, row_number() OVER (PARTITION BY role ORDER BY packet_count DESC, address)::INT AS rank,
       address, packet_count, total_bytes
FROM (
    SELECT 'sender' AS role, src_ip AS address, {VOLUME_AGGS} FROM packets GROUP BY src_ip
    UNION ALL
    SELECT 'receiver', dst_ip, {VOLUME_AGGS} FROM packets GROUP BY dst_ip
)
QUALIFY rank <= 10
"""


def switch_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank switches by inbound minus outbound packet count."""
    return traffic.rank_switch_bottlenecks(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


SWITCH_BOTTLENECKS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT *, packets_in - packets_out AS deficit,
       row_number() OVER (ORDER BY packets_out - packets_in, switch_name)::INT AS rank
FROM (
    SELECT switch_name,
           count(*) FILTER (capture_direction = 'in') AS packets_in,
           count(*) FILTER (capture_direction = 'out') AS packets_out,
           coalesce(sum(total_length) FILTER (capture_direction = 'in'), 0)::BIGINT AS bytes_in,
           coalesce(sum(total_length) FILTER (capture_direction = 'out'), 0)::BIGINT AS bytes_out
    FROM seen WHERE switch_name IS NOT NULL GROUP BY switch_name
)
"""


def protocol_filter(
    spark: SparkSession, data_dir: str, protocols: Sequence[str] = ("tcp", "icmp")
) -> DataFrame:
    """Filter packets to the given protocols (case-insensitive)."""
    return traffic.protocol_filter(read_table(spark, data_dir, "packets"), protocols)


PROTOCOL_FILTER_SQL = "SELECT * FROM packets WHERE regexp_full_match(protocol, '[Tt][Cc][Pp]|[Ii][Cc][Mm][Pp]')"


def packet_browse(
    spark: SparkSession,
    data_dir: str,
    where: str | None = None,
    after: tuple[float, int] | None = (60.0, 0),
    page_size: int = 100,
) -> DataFrame:
    """Return one page of packets after a (timestamp, id) cursor, with their switch and port."""
    tables = read_tables(spark, data_dir, "packets", "ports", "switches")
    is_compacted = Store(spark, data_dir).state().horizon > 0
    return traffic.packet_browse(
        *tables,
        where,
        after,
        page_size,
        traffic.PAGE_PROBE_SECONDS if is_compacted else (),
    )


PACKET_BROWSE_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT * EXCLUDE (us, port_id, at_edge, port_number), port_number
FROM seen WHERE timestamp_seconds > 60 OR (timestamp_seconds = 60 AND id > 0)
ORDER BY timestamp_seconds, id LIMIT 100
"""


def traffic_trend(
    spark: SparkSession,
    data_dir: str,
    bucket_seconds: float = 1.0,
    by: Sequence[str] = ("capture_direction", "protocol"),
) -> DataFrame:
    """Aggregate packet and byte counts per time bucket, by default per second, direction and protocol."""
    return traffic.traffic_trend(
        read_table(spark, data_dir, "packets"), bucket_seconds, by
    )


TRAFFIC_TREND_SQL = f"""
WITH {ENRICHED_PACKETS_CTE} SELECT floor(us / 1e6) AS bucket_start, capture_direction, protocol, {VOLUME_AGGS} FROM seen GROUP BY ALL
"""


def protocol_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outbound traffic and distinct flow counts by switch and protocol, with subtotals."""
    return traffic.compute_protocol_mix(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


PROTOCOL_MIX_SQL = f"""
WITH {ENRICHED_PACKETS_CTE},
counted AS (
    SELECT *, CASE WHEN {HAS_FLOW_KEY} THEN row({FLOW_KEY}) END AS flow,
           unnest(['switch_protocol', 'switch', 'protocol', 'total']) AS level
    FROM seen WHERE capture_direction = 'out' AND switch_name IS NOT NULL
)
SELECT level, if(level LIKE 'switch%', switch_name, '*') AS switch_name,
       if(level LIKE '%protocol', protocol, '*') AS protocol, {VOLUME_AGGS}, count(DISTINCT flow) AS flow_count
FROM counted GROUP BY 1, 2, 3
"""


def port_microbursts(
    spark: SparkSession, data_dir: str, window_us: int = 10_000
) -> DataFrame:
    """Find each port's peak byte count over a sliding window of ``window_us`` (10 ms by default)."""
    return traffic.find_port_microbursts(
        read_table(spark, data_dir, "packets"), window_us
    )


PORT_MICROBURSTS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE},
sized AS (SELECT port_id, capture_direction, us, total_length FROM once WHERE total_length IS NOT NULL),
windows AS (
    SELECT port_id, capture_direction, {TOTAL_BYTES_AGG} AS peak_bytes, peak_end_us, count(*) AS peak_packets
    FROM (SELECT DISTINCT port_id, capture_direction, us AS peak_end_us FROM sized)
    JOIN sized USING (port_id, capture_direction)
    WHERE us > peak_end_us - 10000 AND us <= peak_end_us
    GROUP BY ALL
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY port_id, capture_direction ORDER BY peak_bytes DESC, peak_end_us) = 1
"""
