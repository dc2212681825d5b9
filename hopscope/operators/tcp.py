"""End-to-end TCP analysis: handshakes, retransmissions, round-trip times and port scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    min_by,
    pmod,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.packets import (
    in_tcp_flow,
    is_inbound,
    is_outbound,
    is_syn,
    is_syn_ack,
    to_microseconds,
    request_flow_key,
)
from hopscope.functions.wire import SEQUENCE_SPACE
from hopscope.operators.integrity import deduplicate_frames
from hopscope.operators.network import at_edge
from hopscope.plans.matching import match_first_request_and_reply
from hopscope.plans.ordered import with_lower_median, with_lag
from hopscope.schemas import ENDPOINT_COLUMNS

FRAMES_PER_SLICE = 16_384


def analyze_tcp_handshakes(packets: DataFrame) -> DataFrame:
    """Return each connection attempt with its outcome, handshake latency and, if accepted, negotiated options.

    The first SYN is matched to the first SYN-ACK or RST reply that follows it.
    """
    messages = packets.filter(
        in_tcp_flow() & (is_syn() | is_syn_ack() | col("tcp_flags").startswith("[RST"))
    ).select(
        *request_flow_key(is_syn()),
        is_syn().alias("is_request"),
        to_microseconds().alias("us"),
        is_syn_ack().alias("accepts"),
        "id",
        "mss",
        "sack_perm",
    )
    is_accepted = col("reply.accepts")
    return match_first_request_and_reply(
        messages, ENDPOINT_COLUMNS, details=["id", "accepts", "mss", "sack_perm"]
    ).select(
        *ENDPOINT_COLUMNS,
        col("request.us").alias("syn_us"),
        when(is_accepted, "accepted")
        .when(~is_accepted, "refused")
        .otherwise("unanswered")
        .alias("outcome"),
        (col("reply.us") - col("request.us")).alias("reply_us"),
        when(is_accepted, least("request.mss", "reply.mss")).alias("mss"),
        when(is_accepted, col("request.sack_perm") & col("reply.sack_perm")).alias(
            "sack_perm"
        ),
    )


def count_tcp_retransmissions(packets: DataFrame) -> DataFrame:
    """Count retransmitted and out-of-order data segments per file and connection, as sequence numbers are per file.

    A segment is a retransmission if its sequence number was already seen. Otherwise it is out of order if its
    sequence number precedes the previous segment's, accounting for wraparound.
    """
    stream_keys = ["capture_file", *ENDPOINT_COLUMNS]
    data_segments = (
        deduplicate_frames(packets)
        .filter(in_tcp_flow() & col("seq").isNotNull() & (col("payload_length") > 0))
        .select(*stream_keys, "packet_number", "seq", "payload_length")
    )
    frame_slice = floor_div(col("packet_number"), FRAMES_PER_SLICE)
    seq_space = lit(SEQUENCE_SPACE)
    is_out_of_order = (
        pmod(pmod("seq", seq_space) - pmod("previous_seq", seq_space), seq_space)
        >= SEQUENCE_SPACE // 2
    )
    seq_stats = (
        with_lag(
            data_segments,
            stream_keys,
            ["packet_number"],
            frame_slice,
            "seq",
            "previous_seq",
        )
        .groupBy(*stream_keys, "seq")
        .agg(
            count("*").alias("copies"),
            min_by(is_out_of_order, "packet_number").alias("out_of_order"),
            (F.sum("payload_length") - min_by("payload_length", "packet_number")).alias(
                "repeated_bytes"
            ),
        )
    )
    return seq_stats.groupBy(*stream_keys).agg(
        F.sum("copies").alias("segment_count"),
        F.sum(col("copies") - 1).alias("repeated_count"),
        count_if("out_of_order").alias("out_of_order_count"),
        F.sum("repeated_bytes").alias("repeated_bytes"),
    )


def compute_tcp_rtt(
    packets: DataFrame, ports: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute RTT statistics per IP pair by matching inbound data's TSval to an outbound TSecr on the same edge port."""
    is_probe = is_inbound() & (col("payload_length") > 0) & col("tsval").isNotNull()
    is_echo = is_outbound() & col("tsecr").isNotNull()
    messages = at_edge(
        packets.filter(in_tcp_flow() & (is_probe | is_echo)), ports, links
    ).select(
        "port_id",
        *request_flow_key(is_inbound()),
        when(is_inbound(), col("tsval")).otherwise(col("tsecr")).alias("stamp"),
        is_inbound().alias("is_request"),
        to_microseconds().alias("us"),
    )
    ip_pair_keys = ["src_ip", "dst_ip"]
    histogram = (
        match_first_request_and_reply(messages, ["stamp", "port_id", *ENDPOINT_COLUMNS])
        .filter(col("reply").isNotNull())
        .groupBy(*ip_pair_keys, (col("reply") - col("request")).alias("rtt_us"))
        .agg(count("*").alias("samples"))
    )
    return (
        with_lower_median(histogram, ip_pair_keys, "rtt_us", col("samples"))
        .groupBy(*ip_pair_keys)
        .agg(
            F.sum("samples").alias("sample_count"),
            F.min("rtt_us").alias("min_rtt_us"),
            F.max(when(col("is_median"), col("rtt_us"))).alias("median_rtt_us"),
            F.max("rtt_us").alias("max_rtt_us"),
        )
    )


def detect_port_scans(packets: DataFrame, min_targets: int = 20) -> DataFrame:
    """Summarize each SYN sender, flagging it if it tried at least ``min_targets`` services and under half answered."""
    services = (
        packets.filter(in_tcp_flow() & (is_syn() | is_syn_ack()))
        .select(*request_flow_key(is_syn()), is_syn().alias("is_request"))
        .groupBy("src_ip", "dst_ip", "dst_l4_port")
        .agg(
            bool_or("is_request").alias("tried"),
            bool_or(~col("is_request")).alias("answered"),
        )
        .filter("tried")
    )
    target_count = col("target_count")
    return (
        services.groupBy("src_ip")
        .agg(
            count("*").alias("target_count"),
            count_distinct("dst_ip").alias("address_count"),
            count_if("answered").alias("answered_count"),
        )
        .withColumn(
            "is_suspect",
            (target_count >= min_targets) & (col("answered_count") * 2 < target_count),
        )
    )
