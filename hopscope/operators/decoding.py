"""Decode the headers of captured frames with column expressions, one projection per protocol layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    shiftright,
    struct,
    substring,
    when,
)

from hopscope.functions.wire import (
    TCP_FLAGS,
    TCP_OPTION_FIELDS,
    read_hex,
    hex_to_long,
    format_ipv4_address,
    format_ipv6_address,
    mac_address,
    format_tcp_flags,
    parse_tcp_options,
    read_uint,
)
from hopscope.plans.shaping import code_break, filter_without_pushdown

LINKTYPE_ETHERNET = 1
VLAN_TYPES = (0x8100, 0x88A8)
VLAN_TAGS_PATTERN = "^.{24}((?:(?:8100|88A8).{4})*+)"
# Protocol name -> (EtherType or IP protocol number, fixed header size in bytes).
NETWORK_PROTOCOLS = {"IPv4": (0x0800, 20), "IPv6": (0x86DD, 40), "ARP": (0x0806, 28)}
TRANSPORT_PROTOCOLS = {
    "TCP": (6, 20),
    "UDP": (17, 8),
    "ICMP": (1, 4),
    "ICMPv6": (58, 4),
}
IPV6_FRAGMENT_HEADER = 44
# Hop-by-hop options, routing, fragment and destination options.
IPV6_EXTENSIONS = (0, 43, IPV6_FRAGMENT_HEADER, 60)
MAX_WINDOW_SHIFT = 14


def _protocol_if_header_complete(
    protocols: dict[str, tuple[int, int]], code_col: str, offset_col: str
) -> Column:
    """Return the protocol name for ``code_col``, or null if it is unknown or its fixed header is truncated."""
    remaining = col("captured_length") - col(offset_col)
    return coalesce(
        *(
            when((col(code_col) == code) & (remaining >= size), name)
            for name, (code, size) in protocols.items()
        )
    )


def _next_header_struct(protocol_number: Column, offset: Column) -> Column:
    return struct(
        protocol_number.cast("int").alias("number"), offset.cast("int").alias("start")
    )


def _locate_ipv4_payload() -> Column:
    """Return the protocol number and offset of an IPv4 payload.

    Non-initial fragments have no transport header, so their protocol number is null.
    """
    header_bytes = read_uint("l3", 0, 1).bitwiseAND(0x0F) * 4
    has_header = (read_uint("l3", 6, 2).bitwiseAND(0x1FFF) == 0) & (header_bytes >= 20)
    return _next_header_struct(
        when(has_header, read_uint("l3", 9, 1)), col("l3") + header_bytes
    )


def _locate_ipv6_payload() -> Column:
    """Return the protocol number and offset of an IPv6 payload, skipping any extension headers.

    Each extension header is at least eight bytes long, which bounds the number of iterations.
    """

    def skip_extension(header: Column, _: Column) -> Column:
        def read_field(offset: int, size: int) -> Column:
            return hex_to_long(
                F.hex(substring("frame", header.start + offset + 1, size))
            )

        is_extension = header.number.isin(*IPV6_EXTENSIONS) & (
            header.start + 8 <= col("captured_length")
        )
        after_fragment = _next_header_struct(
            when(read_field(2, 2) < 8, read_field(0, 1)), header.start + 8
        )
        after_other = _next_header_struct(
            read_field(0, 1), header.start + (read_field(1, 1) + 1) * 8
        )
        next_header = when(
            header.number == IPV6_FRAGMENT_HEADER, after_fragment
        ).otherwise(after_other)
        return when(is_extension, next_header).otherwise(header)

    first_protocol = read_uint("l3", 6, 1)
    max_extensions = when(
        first_protocol.isin(*IPV6_EXTENSIONS), shiftright("captured_length", 3)
    ).otherwise(0)
    return aggregate(
        array_repeat(lit(0), max_extensions),
        _next_header_struct(first_protocol, col("l3") + 40),
        skip_extension,
    )


def is_decodable() -> Column:
    """Check whether a frame has a complete Ethernet header and can therefore be assigned a protocol."""
    return (col("link_layer") == LINKTYPE_ETHERNET) & (col("captured_length") >= 14)


def captured_payload() -> Column:
    """Return the captured bytes of a decoded frame's TCP or UDP payload, excluding padding."""
    return substring("frame", col("l7") + 1, col("payload_length"))


def with_layers(frames: DataFrame) -> DataFrame:
    """Add ``network``, ``protocol`` (the innermost complete header) and the offsets ``l2``, ``l3`` and ``l4``.

    Non-Ethernet frames get a null protocol. Tunnelled packets and packets embedded in ICMP messages are not decoded.
    """
    network = col("network")
    tag_bytes = shiftright(
        length(regexp_extract(F.hex("frame"), VLAN_TAGS_PATTERN, 1)), 1
    )
    return (
        frames.withColumn("l2", when(is_decodable(), 0))
        .withColumn(
            "l3",
            col("l2")
            + 14
            + when(read_uint("l2", 12, 2).isin(*VLAN_TYPES), tag_bytes).otherwise(0),
        )
        .withColumn("ether_type", read_uint("l3", -2, 2))
        .withColumn(
            "network",
            coalesce(
                _protocol_if_header_complete(NETWORK_PROTOCOLS, "ether_type", "l3"),
                when(col("l2").isNotNull(), "ETH"),
            ),
        )
        .withColumn(
            "carried",
            when(network == "IPv4", _locate_ipv4_payload()).when(
                network == "IPv6", _locate_ipv6_payload()
            ),
        )
        .withColumns({"ip_protocol": col("carried.number"), "l4": col("carried.start")})
        .withColumn(
            "protocol",
            coalesce(
                _protocol_if_header_complete(TRANSPORT_PROTOCOLS, "ip_protocol", "l4"),
                network,
            ),
        )
        .drop("carried")
    )


def _with_addresses(layers: DataFrame) -> DataFrame:
    network = col("network")

    def read_address(ipv4_offset: int, ipv6_offset: int, mac_offset: int) -> Column:
        ipv4 = when(network == "IPv4", read_hex("l3", ipv4_offset, 4))
        return ipv4.when(network == "IPv6", read_hex("l3", ipv6_offset, 16)).otherwise(
            read_hex("l2", mac_offset, 6)
        )

    def format_address(address: Column) -> Column:
        ipv4 = when(network == "IPv4", format_ipv4_address(address))
        return ipv4.when(network == "IPv6", format_ipv6_address(address)).otherwise(
            mac_address(address)
        )

    hex_addresses = {
        "src_ip": read_address(12, 8, 6),
        "dst_ip": read_address(16, 24, 0),
    }
    return layers.withColumns(hex_addresses).withColumns(
        {name: format_address(col(name)) for name in hex_addresses}
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add the protocol, addresses, transport ports, ``payload_length`` and the payload offset ``l7``.

    The payload length comes from the headers, so it is unaffected by padding or a short snapshot length.
    """
    is_tcp = col("protocol") == "TCP"
    is_udp = col("protocol") == "UDP"
    header_bytes = when(is_tcp, shiftright(read_uint("l4", 12, 1), 4) * 4).when(
        is_udp, 8
    )
    ip_bytes = when(col("network") == "IPv4", read_uint("l3", 2, 2)).otherwise(
        read_uint("l3", 4, 2) + 40
    )
    declared_end = when(is_tcp, col("l3") + ip_bytes).when(
        is_udp, col("l4") + read_uint("l4", 4, 2)
    )
    payload_length = col("declared_end") - col("l7")
    return (
        with_layers(frames)
        .withColumns(
            {
                "l7": (col("l4") + header_bytes).cast("int"),
                "declared_end": declared_end.cast("int"),
            }
        )
        .withColumns(
            {
                "src_l4_port": when(is_tcp | is_udp, read_uint("l4", 0, 2).cast("int")),
                "dst_l4_port": when(is_tcp | is_udp, read_uint("l4", 2, 2).cast("int")),
                "payload_length": when(payload_length >= 0, payload_length),
            }
        )
        .transform(code_break)
        .transform(_with_addresses)
        .transform(code_break)
    )


def with_tcp_headers(decoded: DataFrame) -> DataFrame:
    """Add TCP flags, raw header fields and options. Non-TCP frames get empty flags and no values."""

    def has_flag(name: str) -> Column:
        return col("flag_bits").bitwiseAND(1 << TCP_FLAGS.index(name)) != 0

    def get_option(name: str) -> Column:
        return col("options")[TCP_OPTION_FIELDS.index(name)]

    option_bytes = substring("frame", col("tcp") + 21, col("l7") - col("tcp") - 20)
    shift = (
        when(col("shift") > MAX_WINDOW_SHIFT, MAX_WINDOW_SHIFT)
        .otherwise(col("shift"))
        .cast("int")
    )
    return (
        decoded.withColumn("tcp", when(col("protocol") == "TCP", col("l4")))
        .withColumns(
            {
                "flag_bits": read_uint("tcp", 13, 1),
                "options": parse_tcp_options(option_bytes),
            }
        )
        .withColumn("shift", hex_to_long(get_option("shift")))
        .withColumns(
            {
                "tcp_flags": when(col("tcp").isNull(), "").otherwise(
                    format_tcp_flags(col("flag_bits"))
                ),
                "is_syn": has_flag("SYN"),
                "raw_seq": read_uint("tcp", 4, 4),
                "raw_ack": when(has_flag("ACK"), read_uint("tcp", 8, 4)),
                "raw_window": read_uint("tcp", 14, 2).cast("int"),
                "mss": hex_to_long(get_option("mss")).cast("int"),
                "sack_perm": coalesce(get_option("sack") != "", lit(False)),
                "tsval": hex_to_long(get_option("stamps").substr(1, 8)),
                "tsecr": hex_to_long(get_option("stamps").substr(9, 8)),
                "window_scale": call_function("shiftleft", lit(1), shift),
            }
        )
        .drop("tcp", "flag_bits", "options", "shift")
    )


def decode_tcp_segments(frames: DataFrame) -> DataFrame:
    """Return the frames that contain a TCP header, fully decoded."""
    return with_tcp_headers(
        filter_without_pushdown(decode_frames(frames), col("protocol") == "TCP")
    )
