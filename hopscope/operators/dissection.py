"""Summarise decoded frames in the text dump format and identify their application protocols."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    format_string,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

from hopscope.functions.wire import (
    read_hex,
    format_ipv4_address,
    lower_hex,
    mac_address,
    read_uint,
)
from hopscope.operators.decoding import captured_payload
from hopscope.operators.summaries import ARROW, LABELLED_FIELDS, SACK_TOKEN
from hopscope.plans.shaping import code_break
from hopscope.schemas import FRAME_KEY

# Registered ports of common applications.
TCP_SERVICES = {
    21: "FTP",
    22: "SSH",
    25: "SMTP",
    53: "DNS",
    80: "HTTP",
    443: "TLS",
    8080: "HTTP",
    8443: "TLS",
}
UDP_SERVICES = {
    53: "DNS",
    67: "DHCP",
    123: "NTP",
    161: "SNMP",
    443: "QUIC",
    514: "Syslog",
    5004: "RTP",
    5353: "MDNS",
}
# Message type names by numeric type code.
ICMP_TYPES = {
    0: "Echo (ping) reply",
    3: "Destination unreachable",
    8: "Echo (ping) request",
    11: "Time exceeded",
}
ICMPV6_TYPES = {
    1: "Destination unreachable",
    2: "Packet too big",
    3: "Time exceeded",
    128: "Echo (ping) request",
    129: "Echo (ping) reply",
    133: "Router Solicitation",
    134: "Router Advertisement",
    135: "Neighbor Solicitation",
    136: "Neighbor Advertisement",
    143: "Multicast Listener Report",
}
TLS_RECORDS = {
    20: "Change Cipher Spec",
    21: "Alert",
    22: "Handshake",
    23: "Application Data",
}
TLS_HANDSHAKES = {
    1: "Client Hello",
    2: "Server Hello",
    4: "New Session Ticket",
    11: "Certificate",
}
DNS_TYPES = {
    1: "A",
    2: "NS",
    5: "CNAME",
    6: "SOA",
    12: "PTR",
    15: "MX",
    16: "TXT",
    28: "AAAA",
    33: "SRV",
}

# Protocol signatures, matched against the start of a payload decoded as one character per byte.
HTTP_METHODS = "GET|HEAD|POST|PUT|DELETE|CONNECT|OPTIONS|TRACE|PATCH"
HTTP_START_PATTERN = (
    rf"\A(?:(?:{HTTP_METHODS}) \S++(?: HTTP/|.{{0,5}}\z)|HTTP/\d\.\d \d\d\d)"
)
SSH_START_PATTERN = r"\ASSH-\d\.\d+-"
TLS_START_PATTERN = r"\A[\x14-\x17]\x03[\x00-\x04]"
DNS_LABEL_PATTERN = "|".join(rf"\x{length:02x}.{{{length}}}" for length in range(1, 64))
DNS_QUESTION_PATTERN = rf"(?s)\A.{{4}}(?!\x00\x00).{{8}}((?:{DNS_LABEL_PATTERN}){{0,127}}+)\x00(?:\x00(.)|..).."
PRINTABLE_PREFIX_PATTERN = r"\A[ -~]*"


def _lookup_name(names: Mapping[int, str], code: Column) -> Column:
    lookup_map = map_from_arrays(lit(list(names)), lit(list(names.values())))
    return try_element_at(lookup_map, code.cast("int"))


def _join_non_null(*parts: Column | str) -> Column:
    """Join the non-null parts with single spaces."""
    return concat_ws(" ", *(lit(part) for part in parts))


def _format_field(label: str, value: Column) -> Column:
    return concat(lit(label), value.cast("string"))


def _format_hex_field(label: str, header: str, offset: int) -> Column:
    return _format_field(f"{label}0x", lower_hex(read_hex(header, offset, 2)))


def _describe_control_frame() -> Column:
    """Build the description of a frame without transport ports."""
    protocol = col("protocol")
    icmp_type = col("icmp_type")
    name = when(protocol == "ICMP", _lookup_name(ICMP_TYPES, icmp_type)).otherwise(
        _lookup_name(ICMPV6_TYPES, icmp_type)
    )
    icmp_fields = _format_field("type=", icmp_type), _format_field(
        "code=", read_uint("l4", 1, 1)
    )
    sender = format_ipv4_address(read_hex("l3", 14, 4))
    target = format_ipv4_address(read_hex("l3", 24, 4))
    arp_reply = _join_non_null(sender, "is at", mac_address(read_hex("l3", 8, 6)))
    arp_request = _join_non_null("Who has", concat(target, lit("?")), "Tell", sender)
    return (
        when(
            icmp_type.isNotNull(),
            _join_non_null(coalesce(name, lit("Message")), *icmp_fields),
        )
        .when(
            protocol == "ARP",
            when(read_uint("l3", 6, 2) == 2, arp_reply).otherwise(arp_request),
        )
        .when(
            protocol == "ETH",
            _join_non_null("Ethernet II", _format_hex_field("type=", "l3", -2)),
        )
        .when(
            col("ip_protocol").isNotNull(),
            _join_non_null("Undecoded IP protocol", col("ip_protocol")),
        )
        .when(protocol.isNotNull(), "Fragmented IP protocol")
    )


def with_messages(decoded: DataFrame) -> DataFrame:
    """Add a ``message`` of at least three words, derived from the raw bytes, to frames without transport ports."""
    return (
        decoded.withColumn(
            "icmp_type",
            when(col("protocol").isin("ICMP", "ICMPv6"), read_uint("l4", 0, 1)),
        )
        .transform(code_break)
        .withColumn(
            "message",
            when(~col("protocol").isin("TCP", "UDP"), _describe_control_frame()),
        )
        .transform(code_break)
    )


def description() -> Column:
    """Return a frame's ``message``, falling back to the transport header fields that a dump line requires."""
    fields = [
        _format_field(label, col(name)) for name, (label, _) in LABELLED_FIELDS.items()
    ]
    fields.insert(
        list(LABELLED_FIELDS).index("tsval"), when(col("sack_perm"), SACK_TOKEN)
    )
    transport = _join_non_null(
        col("src_l4_port"),
        ARROW,
        col("dst_l4_port"),
        nullif("tcp_flags", lit("")),
        *fields,
    )
    return coalesce("message", when(col("src_l4_port").isNotNull(), transport))


def highest_protocol() -> Column:
    """Return the ``application`` detected by :func:`with_applications`, falling back to the frame's ``protocol``."""
    return coalesce("application", "protocol")


def format_summary_line(protocol: Column) -> Column:
    """Format a frame from :func:`with_messages` as a dump line that parses back to the same values."""
    return _join_non_null(
        col("packet_number"),
        format_string("%.9f", "timestamp_seconds"),
        col("src_ip"),
        ARROW,
        col("dst_ip"),
        protocol,
        coalesce(col("total_length").cast("string"), lit("-")),
        description(),
    )


def _describe_application() -> Column:
    """Summarise a recognised payload, or report the length of an unrecognised one."""
    application = col("by_content")
    payload = col("payload")
    record_type = read_uint("l7", 0, 1)
    handshake = when(
        record_type == 22, _lookup_name(TLS_HANDSHAKES, read_uint("l7", 5, 1))
    )
    query_name = regexp_replace(
        regexp_extract(payload, DNS_QUESTION_PATTERN, 1), "[^!-~]", "."
    )
    dns_summary = _join_non_null(
        "Standard query",
        when(read_uint("l7", 2, 1) >= 0x80, "response"),
        _format_hex_field("", "l7", 0),
        _lookup_name(
            DNS_TYPES, F.ascii(regexp_extract(payload, DNS_QUESTION_PATTERN, 2))
        ),
        coalesce(nullif(substr(query_name, lit(2)), lit("")), lit("<Root>")),
    )
    return (
        when(
            application.isin("HTTP", "SSH"),
            regexp_extract(payload, PRINTABLE_PREFIX_PATTERN, 0),
        )
        .when(
            application == "TLS",
            coalesce(handshake, _lookup_name(TLS_RECORDS, record_type)),
        )
        .when(application.isin("DNS", "MDNS"), dns_summary)
        .otherwise(
            concat(
                _format_field("Application data (len=", col("payload_length")), lit(")")
            )
        )
    )


def with_applications(decoded: DataFrame) -> DataFrame:
    """Add each frame's ``application`` protocol, if any, and its ``message``, both derived from the raw bytes.

    ``evidence`` records how the protocol was identified: by ``payload`` signature (HTTP, TLS and SSH on any port,
    and DNS questions), by registered ``port`` alone, or by ``header`` if no application is detected. Streams are not
    reassembled, so mid-stream segments on an unregistered port are reported as plain TCP.
    """
    is_tcp = col("protocol") == "TCP"
    is_decoded = col("protocol").isNotNull()
    payload = col("payload")

    def get_service(port: Column) -> Column:
        return when(is_tcp, _lookup_name(TCP_SERVICES, port)).otherwise(
            _lookup_name(UDP_SERVICES, port)
        )

    ports = "src_l4_port", "dst_l4_port"
    by_port = when(
        col("payload_length") > 0,
        coalesce(get_service(least(*ports)), get_service(greatest(*ports))),
    )
    by_content = (
        when(is_tcp & payload.rlike(HTTP_START_PATTERN), "HTTP")
        .when(is_tcp & payload.rlike(TLS_START_PATTERN), "TLS")
        .when(is_tcp & payload.rlike(SSH_START_PATTERN), "SSH")
        .when(
            ~is_tcp
            & col("by_port").isin("DNS", "MDNS")
            & payload.rlike(DNS_QUESTION_PATTERN),
            col("by_port"),
        )
    )
    evidence = when(col("by_content").isNotNull(), "payload").when(
        col("by_port").isNotNull(), "port"
    )
    message = when(col("application").isNotNull(), _describe_application()).otherwise(
        col("message")
    )
    return (
        with_messages(decoded)
        .withColumns(
            {"payload": decode(captured_payload(), "ISO-8859-1"), "by_port": by_port}
        )
        .withColumn("by_content", by_content)
        .withColumn("application", coalesce("by_content", "by_port"))
        .withColumns(
            {"evidence": evidence.when(is_decoded, "header"), "message": message}
        )
        .drop("payload", "by_port", "by_content")
    )


def dissect_applications(packets: DataFrame) -> DataFrame:
    """Return the highest ``protocol``, ``transport`` and ``description`` of frames from :func:`with_applications`."""
    return packets.filter(col("packet_number").isNotNull()).select(
        *FRAME_KEY,
        "src_ip",
        "dst_ip",
        "total_length",
        highest_protocol().alias("protocol"),
        when(col("protocol").isin("TCP", "UDP"), col("protocol")).alias("transport"),
        "evidence",
        description().alias("description"),
    )
