"""Dashboard queries: the five reports, JSON export, chart series and ad hoc SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import flowlets, flows, links, reports, traffic
from hopscope.operators.network import get_outbound_packets
from hopscope.plans.lineage import fresh_path
from hopscope.queries.shared_sql import (
    FLOW_KEY,
    HAS_FLOW_KEY,
    ENRICHED_PACKETS_CTE,
    VOLUME_AGGS,
)
from hopscope.sources.tables import read_table, read_tables


def packets_per_port(
    spark: SparkSession, data_dir: str, direction: str = "out"
) -> DataFrame:
    """Count packets per switch port (outbound by default), with each port's percentage of the total."""
    return traffic.packets_per_port(
        *read_tables(spark, data_dir, "packets", "ports", "switches"), direction
    )


PACKETS_PER_PORT_SQL = """
WITH sent AS (
    SELECT src_port_id, count(*) AS n, sum(count(*)) OVER () AS overall
    FROM packets WHERE capture_direction = 'out' GROUP BY src_port_id
)
SELECT switches.name AS switch_name, port_number, n AS packet_count,
       ((20000 * n + overall) // (2 * overall))::DOUBLE / 100 AS percent_of_total
FROM sent, ports, switches
WHERE ports.id = src_port_id AND switches.id = switch_id
"""


def link_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bytes, active period and mean throughput per link."""
    return links.link_throughput(
        *read_tables(spark, data_dir, "packets", "links", "ports", "switches")
    )


LINK_THROUGHPUT_SQL = """
WITH credited AS (
    SELECT l.id AS link_id, k.id, total_length, timestamp_seconds FROM packets k JOIN links l ON src_port_id = port1_id
    UNION
    SELECT l.id, k.id, total_length, timestamp_seconds FROM packets k JOIN links l ON dst_port_id = port2_id
),
activity AS (
    SELECT link_id, sum(total_length)::BIGINT AS total_bytes,
           min(timestamp_seconds) AS first_ts, max(timestamp_seconds) AS last_ts, nullif(last_ts - first_ts, 0) AS span
    FROM credited WHERE total_length IS NOT NULL GROUP BY link_id
),
owners AS (SELECT ports.id, name FROM ports JOIN switches ON switches.id = switch_id)
SELECT link_id,
       (SELECT name FROM owners WHERE owners.id = port1_id) AS endpoint1,
       (SELECT name FROM owners WHERE owners.id = port2_id) AS endpoint2,
       link_type, total_bytes, first_ts, last_ts,
       round_even(total_bytes / span * 100, 0) / 100 AS bytes_per_second,
       round_even(total_bytes * 8 / span / 1000 * 100, 0) / 100 AS kilobits_per_second
FROM activity JOIN links ON links.id = link_id
"""


def distinct_flows(
    spark: SparkSession,
    data_dir: str,
    src_ip: str | None = reports.DEFAULT_SOURCE_IP,
    port_id: int | None = None,
    direction: str | None = None,
) -> DataFrame:
    """Return the distinct flows from a source IP, with their packet and byte counts."""
    return flows.distinct_flows(
        read_table(spark, data_dir, "packets"), src_ip, port_id, direction
    )


DISTINCT_FLOWS_SQL = f"""
SELECT {FLOW_KEY}, {VOLUME_AGGS} FROM packets
WHERE src_ip = '{reports.DEFAULT_SOURCE_IP}' AND {HAS_FLOW_KEY} AND total_length IS NOT NULL GROUP BY ALL
"""


def flowlet_count(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = flowlets.GAP_SECONDS,
    exact: bool = False,
    per_switch: bool = False,
) -> DataFrame:
    """Count outbound flowlets, either across all hops or per switch. The gap threshold defaults to 50 ms."""
    packets = read_table(spark, data_dir, "packets")
    if per_switch:
        packets = get_outbound_packets(
            packets, *read_tables(spark, data_dir, "ports", "switches")
        )
    return flowlets.flowlet_count(
        packets, gap_seconds, exact, by=["switch_name"] if per_switch else []
    )


FLOWLET_COUNT_SQL = f"""
SELECT count(*) - count(*) FILTER (gap <= 0.05) AS estimated_outbound_flowlet_count
FROM (
    SELECT timestamp_seconds - lag(timestamp_seconds) OVER (PARTITION BY {FLOW_KEY} ORDER BY timestamp_seconds) AS gap
    FROM packets WHERE capture_direction = 'out' AND {HAS_FLOW_KEY}
)
"""


def average_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payload size per capture direction."""
    return traffic.average_payload(read_table(spark, data_dir, "packets"))


AVERAGE_PAYLOAD_SQL = """
SELECT capture_direction, (sign(total) * ((20000 * abs(total) + n) // (2 * n)))::DOUBLE / 10000 AS avg_payload_length
FROM (SELECT capture_direction, sum(payload_length) AS total, count(payload_length) AS n FROM packets GROUP BY ALL)
WHERE n > 0
"""


def export_reports_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five reports as JSON records, and return every field as read back from the files."""
    output = output or fresh_path(spark, "reports")
    results = reports.run_reports(partial(read_table, spark, data_dir))
    reports.export_reports(spark, results, output)
    return reports.read_exported_fields(
        spark, {name: df.schema for name, df in results.items()}, output
    )


EXPORTED_FIELDS_SQL = f"""
WITH records AS (
    SELECT 'packets_per_port' AS report, to_json(r) AS record,
           row_number() OVER (ORDER BY percent_of_total DESC, switch_name, port_number) AS record_number
    FROM ({PACKETS_PER_PORT_SQL}) r
    UNION ALL
    SELECT 'link_throughput', to_json(r), row_number() OVER (ORDER BY kilobits_per_second DESC NULLS LAST, link_id)
    FROM ({LINK_THROUGHPUT_SQL}) r
    UNION ALL
    SELECT 'distinct_flows', to_json(r), row_number() OVER (ORDER BY total_bytes DESC, {FLOW_KEY})
    FROM ({DISTINCT_FLOWS_SQL}) r
    UNION ALL
    SELECT 'flowlet_count', to_json(r), 1 FROM ({FLOWLET_COUNT_SQL}) r
    UNION ALL
    SELECT 'average_payload', to_json(r), row_number() OVER (ORDER BY capture_direction) FROM ({AVERAGE_PAYLOAD_SQL}) r
)
SELECT report, record_number, field,
       CASE WHEN json_type(record, field) = 'VARCHAR' THEN record ->> field END AS text_value,
       CASE WHEN json_type(record, field) <> 'VARCHAR' THEN try_cast(record ->> field AS DOUBLE) END AS number_value
FROM (SELECT *, unnest(json_keys(record)) AS field FROM records)
"""


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled data series for the dashboard's two bar charts."""
    chart_reports = reports.run_reports(
        partial(read_table, spark, data_dir), ["packets_per_port", "link_throughput"]
    )
    return reports.build_chart_series(*chart_reports.values())


REPORT_SERIES_SQL = f"""
SELECT 'packets_per_port' AS series,
       row_number() OVER (ORDER BY percent_of_total DESC, switch_name, port_number) AS bar_number,
       switch_name || '-eth' || port_number AS label, packet_count::DOUBLE AS value
FROM ({PACKETS_PER_PORT_SQL})
UNION ALL
SELECT 'link_throughput', row_number() OVER (ORDER BY kilobits_per_second DESC NULLS LAST, link_id),
       coalesce(endpoint1, 'null') || ' → ' || coalesce(endpoint2, 'null'), kilobits_per_second
FROM ({LINK_THROUGHPUT_SQL})
"""

# Example of an ad hoc user query in Spark SQL.
PROTOCOL_BY_SWITCH_SQL = """
SELECT s.name AS switch_name, k.capture_direction, count(*) AS packet_count,
       count(DISTINCT k.src_ip) AS sender_count, count(DISTINCT h.ip_address) AS named_sender_count
FROM packets k
JOIN ports p ON p.id = CASE k.capture_direction WHEN 'out' THEN k.src_port_id WHEN 'in' THEN k.dst_port_id END
JOIN switches s ON s.id = p.switch_id
LEFT JOIN (SELECT DISTINCT ip_address FROM end_hosts) h ON h.ip_address = k.src_ip
WHERE k.protocol = :protocol AND p.id IN (SELECT explode(array(port1_id, port2_id)) FROM links)
GROUP BY ALL
"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example parameterized SQL query that counts UDP packets and senders on each switch's linked ports."""
    return reports.sql_query(
        spark,
        partial(read_table, spark, data_dir),
        PROTOCOL_BY_SWITCH_SQL,
        {"protocol": "UDP"},
    )


UDP_BY_SWITCH_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT switch_name, capture_direction, count(*) AS packet_count, count(DISTINCT src_ip) AS sender_count,
       count(DISTINCT src_ip) FILTER (src_ip IN (SELECT ip_address FROM end_hosts)) AS named_sender_count
FROM seen
WHERE protocol = 'UDP' AND switch_name IS NOT NULL AND EXISTS (FROM links WHERE port_id IN (port1_id, port2_id))
GROUP BY switch_name, capture_direction
"""
