"""TCP connection analysis and per-hop segment tracking queries."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import segments, tcp
from hopscope.queries.shared_sql import (
    REVERSE_FLOW_CONDITION,
    ENDPOINT_COLUMNS,
    FLOW_KEY,
    HAS_FLOW_KEY,
    HAS_SEGMENT_KEY,
    ENRICHED_PACKETS_CTE,
    SEGMENT_KEY,
)
from hopscope.sources.tables import read_table, read_tables

# The tcp CTE selects packets in TCP flows and flags SYN (opens) and SYN-ACK (accepts) packets.
TCP = f"""{ENRICHED_PACKETS_CTE},
tcp AS (
    SELECT *, tcp_flags ^@ '[SYN' AND ack IS NULL AS opens, tcp_flags ^@ '[SYN' AND ack IS NOT NULL AS accepts
    FROM seen WHERE protocol = 'TCP' AND {HAS_FLOW_KEY}
)"""


def tcp_handshakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection attempt with its outcome, handshake latency and negotiated options."""
    return tcp.analyze_tcp_handshakes(read_table(spark, data_dir, "packets"))


TCP_HANDSHAKES_SQL = f"""
WITH {TCP},
openers AS (SELECT * FROM tcp WHERE opens QUALIFY row_number() OVER (PARTITION BY {ENDPOINT_COLUMNS} ORDER BY us, id) = 1)
SELECT a.src_ip, a.dst_ip, a.src_l4_port, a.dst_l4_port, a.us AS syn_us,
       CASE WHEN b.id IS NULL THEN 'unanswered' WHEN b.accepts THEN 'accepted' ELSE 'refused' END AS outcome,
       b.us - a.us AS reply_us,
       CASE WHEN b.accepts THEN least(a.mss, b.mss) END AS mss,
       CASE WHEN b.accepts THEN a.sack_perm AND b.sack_perm END AS sack_perm
FROM openers a LEFT JOIN (FROM tcp WHERE accepts OR tcp_flags ^@ '[RST') b ON {REVERSE_FLOW_CONDITION} AND b.us >= a.us
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.us, b.id) = 1
"""


def tcp_retransmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retransmitted and out-of-order segments at each capture point."""
    return tcp.count_tcp_retransmissions(read_table(spark, data_dir, "packets"))


TCP_RETRANSMISSIONS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT capture_file, {ENDPOINT_COLUMNS}, count(*) AS segment_count, count(*) FILTER (repeated) AS repeated_count,
       count(*) FILTER (NOT repeated AND (step % 4294967296 + 4294967296) % 4294967296 >= 2147483648)
           AS out_of_order_count,
       coalesce(sum(payload_length) FILTER (repeated), 0)::BIGINT AS repeated_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_file, {ENDPOINT_COLUMNS}, seq ORDER BY packet_number) > 1 AS repeated,
           seq::HUGEINT - lag(seq) OVER (PARTITION BY capture_file, {ENDPOINT_COLUMNS} ORDER BY packet_number) AS step
    FROM once WHERE protocol = 'TCP' AND {HAS_FLOW_KEY} AND seq IS NOT NULL AND payload_length > 0
)
GROUP BY ALL
"""


def tcp_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute round-trip times per address pair from TCP timestamp echoes at the sender's port."""
    return tcp.compute_tcp_rtt(
        *read_tables(spark, data_dir, "packets", "ports", "links")
    )


TCP_ROUND_TRIPS_SQL = f"""
WITH {TCP},
probes AS (
    SELECT port_id, {ENDPOINT_COLUMNS}, tsval, min(us) AS us FROM tcp
    WHERE capture_direction = 'in' AND at_edge AND payload_length > 0 GROUP BY port_id, {ENDPOINT_COLUMNS}, tsval
),
trips AS (
    SELECT a.*, min(b.us - a.us) AS rtt
    FROM probes a JOIN tcp b ON {REVERSE_FLOW_CONDITION} AND b.port_id = a.port_id AND b.tsecr = a.tsval
    WHERE b.capture_direction = 'out' AND b.us >= a.us GROUP BY ALL
)
SELECT src_ip, dst_ip, count(*) AS sample_count, min(rtt) AS min_rtt_us,
       list(rtt ORDER BY rtt)[(count(*) + 1) // 2] AS median_rtt_us, max(rtt) AS max_rtt_us
FROM trips GROUP BY src_ip, dst_ip
"""


def scan_suspects(
    spark: SparkSession, data_dir: str, min_targets: int = 20
) -> DataFrame:
    """Return SYN senders, flagging those that try at least ``min_targets`` services with a low response rate."""
    return tcp.detect_port_scans(read_table(spark, data_dir, "packets"), min_targets)


SCAN_SUSPECTS_SQL = f"""
WITH {TCP}
SELECT src_ip, count(*) AS target_count, count(DISTINCT dst_ip) AS address_count,
       count(*) FILTER (answered) AS answered_count,
       target_count >= 20 AND answered_count < target_count / 2 AS is_suspect
FROM (
    SELECT DISTINCT src_ip, dst_ip, dst_l4_port, EXISTS (
        FROM tcp b WHERE accepts AND b.src_ip = a.dst_ip AND b.dst_ip = a.src_ip AND b.src_l4_port = a.dst_l4_port
    ) AS answered
    FROM tcp a WHERE opens
)
GROUP BY src_ip
"""


def link_loss_and_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and one-way delay per inter-switch link by matching segments captured at both ends."""
    return segments.link_loss_and_delay(
        *read_tables(spark, data_dir, "packets", "links")
    )


LINK_LOSS_AND_DELAY_SQL = f"""
WITH {ENRICHED_PACKETS_CTE},
ways AS (
    SELECT id AS link_id, unnest(['forward', 'reverse']) AS link_direction,
           unnest([port1_id, port2_id]) AS sender, unnest([port2_id, port1_id]) AS receiver
    FROM links WHERE link_type = 'switch-switch'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY port_id, capture_direction, {SEGMENT_KEY} ORDER BY us) AS n
    FROM once WHERE {HAS_SEGMENT_KEY}
),
pairs AS (
    SELECT link_id, link_direction, s.us AS sent, r.us AS received, r.us - s.us AS delay
    FROM (FROM ways JOIN numbered ON port_id = sender AND capture_direction = 'out') s
    FULL JOIN (FROM ways JOIN numbered ON port_id = receiver AND capture_direction = 'in') r
        USING (link_id, link_direction, {SEGMENT_KEY}, n)
)
SELECT link_id, link_direction, count(sent) AS sent_count, count(received) AS received_count,
       count(delay) AS matched_count, count(sent) - count(delay) AS lost_count, min(delay) AS min_delay_us,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us, max(delay) AS max_delay_us
FROM pairs GROUP BY link_id, link_direction
"""


def switch_queue_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment queueing delay per switch and egress port."""
    return segments.switch_queue_delay(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


SWITCH_QUEUE_DELAY_SQL = f"""
WITH {ENRICHED_PACKETS_CTE},
placed AS (SELECT *, row({SEGMENT_KEY}, switch_name) AS visit FROM once WHERE {HAS_SEGMENT_KEY} AND switch_name IS NOT NULL),
waits AS (
    SELECT o.switch_name, o.port_number, o.us - i.us AS wait
    FROM (FROM placed WHERE capture_direction = 'out') o
    LEFT JOIN (FROM placed WHERE capture_direction = 'in') i
        ON i.visit = o.visit AND i.us >= o.us - 1000000 AND i.us <= o.us + 1000000
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY abs(o.us - i.us), i.us) = 1
)
SELECT switch_name, port_number, count(*) AS out_count, count(wait) AS matched_count,
       avg(wait) AS mean_wait_us, max(wait) AS max_wait_us
FROM waits GROUP BY ALL
"""


def flow_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's routes (the sets of switches its segments traversed) and the traffic on each route."""
    return segments.flow_routes(
        *read_tables(spark, data_dir, "packets", "ports", "switches")
    )


FLOW_ROUTES_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT {FLOW_KEY}, route, count(*) AS segment_count, sum(payload_length)::BIGINT AS payload_bytes
FROM (
    SELECT {SEGMENT_KEY}, string_agg(DISTINCT switch_name, ',' ORDER BY switch_name) AS route
    FROM seen WHERE {HAS_SEGMENT_KEY} AND switch_name IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""
