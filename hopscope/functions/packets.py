"""Column expressions for the packets table."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, count, expr, lit, when

from hopscope.functions.arithmetic import round_half_away, sum_or_zero
from hopscope.schemas import ENDPOINT_COLUMNS

MICROS_PER_SECOND = 1_000_000
# Maps each capture direction to the column that holds the capture port ID.
PORT_COLUMNS = {"out": "src_port_id", "in": "dst_port_id"}


def to_microseconds(seconds: Column | None = None) -> Column:
    """Convert seconds (default: the packet timestamp) to integer microseconds so that intervals compare exactly."""
    return round_half_away(
        (col("timestamp_seconds") if seconds is None else seconds) * MICROS_PER_SECOND
    )


def is_outbound() -> Column:
    """Check whether the packet was captured leaving a switch."""
    return col("capture_direction") == "out"


def is_inbound() -> Column:
    """Check whether the packet was captured entering a switch."""
    return col("capture_direction") == "in"


def capture_port_id() -> Column:
    """Return the ID of the switch port where the packet was captured."""
    return when(is_outbound(), col(PORT_COLUMNS["out"])).when(
        is_inbound(), col(PORT_COLUMNS["in"])
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all ``columns`` are non-null, using a predicate that can be pushed down to Parquet scans."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def in_flow() -> Column:
    """Check whether the packet has both transport ports and therefore belongs to a flow."""
    return all_not_null(["src_l4_port", "dst_l4_port"])


def in_tcp_flow() -> Column:
    """Check whether the packet belongs to a flow and its highest decoded protocol is TCP."""
    return (col("protocol") == "TCP") & in_flow()


def is_syn() -> Column:
    """Check whether the segment is a SYN (connection request)."""
    return col("tcp_flags").startswith("[SYN") & col("ack").isNull()


def is_syn_ack() -> Column:
    """Check whether the segment is a SYN-ACK (connection accepted)."""
    return col("tcp_flags").startswith("[SYN") & col("ack").isNotNull()


def request_flow_key(is_request: Column) -> list[Column]:
    """Return the IP and port columns, swapped unless ``is_request``, so a response has the same key as its request."""
    return [
        when(is_request, col(col_name)).otherwise(col(reverse_col_name)).alias(col_name)
        for col_name, reverse_col_name in zip(
            ENDPOINT_COLUMNS, ("dst_ip", "src_ip", "dst_l4_port", "src_l4_port")
        )
    ]


def volume_aggregates() -> list[Column]:
    """Return the ``packet_count`` and ``total_bytes`` aggregates for a group of packets."""
    return [
        count("*").alias("packet_count"),
        sum_or_zero("total_length").alias("total_bytes"),
    ]


def volume_rollup_aggregates() -> list[Column]:
    """Sum ``packet_count`` and ``total_bytes`` over rows pre-aggregated with :func:`volume_aggregates`."""
    return [sum_or_zero(name).alias(name) for name in ("packet_count", "total_bytes")]


def port_label() -> Column:
    """Format ``switch_name`` and ``port_number`` as an interface name, such as ``s1-eth2``."""
    return concat("switch_name", lit("-eth"), col("port_number").cast("string"))
