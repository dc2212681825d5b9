"""Address queries: locations, communication patterns and flood detection."""

from pyspark.sql import DataFrame, SparkSession

from hopscope.operators import addresses
from hopscope.operators.pseudonyms import pseudonymize_addresses
from hopscope.plans.lineage import fresh_path, write_table
from hopscope.queries.shared_sql import ENRICHED_PACKETS_CTE, VOLUME_AGGS
from hopscope.sources.tables import read_table, read_tables


def address_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switch port that each address is attached to."""
    return addresses.locate_addresses(
        *read_tables(spark, data_dir, "packets", "ports", "switches", "links")
    )


ADDRESS_LOCATIONS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT *, count(*) OVER (PARTITION BY address) AS port_count
FROM (
    SELECT src_ip AS address, switch_name, port_number, count(*) AS packet_count
    FROM entered WHERE switch_name IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY packet_count DESC, switch_name, port_number) = 1
"""


def traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by ingress switch and destination switch."""
    return addresses.compute_traffic_matrix(
        *read_tables(spark, data_dir, "packets", "ports", "switches", "links")
    )


TRAFFIC_MATRIX_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT entered.switch_name AS src_switch, coalesce(home.switch_name, '?') AS dst_switch, {VOLUME_AGGS},
       count(DISTINCT row(src_ip, dst_ip)) AS address_pairs
FROM entered LEFT JOIN ({ADDRESS_LOCATIONS_SQL}) home ON home.address = dst_ip
WHERE entered.switch_name IS NOT NULL GROUP BY 1, 2
"""


def sender_surges(
    spark: SparkSession,
    data_dir: str,
    history_seconds: int = 60,
    min_senders: int = 10,
    factor: float = 5,
) -> DataFrame:
    """Count senders per destination and second, flagging surges over a trailing baseline (one minute by default)."""
    return addresses.detect_sender_surges(
        read_table(spark, data_dir, "packets"), history_seconds, min_senders, factor
    )


SENDER_SURGES_SQL = f"""
WITH {ENRICHED_PACKETS_CTE},
seconds AS (
    SELECT dst_ip, floor(us / 1e6)::BIGINT AS bucket_start, count(DISTINCT src_ip) AS sender_count
    FROM seen GROUP BY ALL
)
SELECT a.*, coalesce(sum(b.sender_count), 0) / 60 AS baseline,
       a.sender_count >= 10 AND a.sender_count * 12 >= coalesce(sum(b.sender_count), 0) AS is_surge
FROM seconds a
LEFT JOIN seconds b ON b.dst_ip = a.dst_ip AND b.bucket_start >= a.bucket_start - 60 AND b.bucket_start < a.bucket_start
GROUP BY 1, 2, 3
"""


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the address traffic graph. Tenants should not share a component."""
    return addresses.find_address_components(read_table(spark, data_dir, "packets"))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by PageRank over the traffic graph."""
    return addresses.compute_address_pagerank(read_table(spark, data_dir, "packets"))


def pseudonymize_packets(
    spark: SparkSession, data_dir: str, key: str = "", output: str | None = None
) -> DataFrame:
    """Write a shareable copy of the packets, pseudonymized with a secret key while preserving flows and subnets."""
    pseudonymized = pseudonymize_addresses(
        read_table(spark, data_dir, "packets"), key.encode()
    )
    return write_table(
        pseudonymized, output or fresh_path(spark, "pseudonymized-packets")
    )
