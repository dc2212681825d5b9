"""Read header fields from the binary column ``frame``.

``header_col`` is always the name of an integer column that holds the zero-based byte offset of a header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    expr,
    lit,
    regexp_replace,
    split,
    translate,
    when,
)

# TCP flags, ordered from the least significant bit.
TCP_FLAGS = ("FIN", "SYN", "RST", "PSH", "ACK", "URG", "ECE", "CWR")
SEQUENCE_SPACE = 2**32
MAX_TCP_OPTION_BYTES = 40

# Matches hex-encoded TCP options. A repeated group captures its last match, and parsing stops at the first option that
# matches no alternative: End of Option List, a known kind with an invalid length, or a truncated option.
_OPTION_LENGTH_AND_DATA_PATTERN = "|".join(
    f"{length:02X}.{{{2 * (length - 2)}}}"
    for length in range(2, MAX_TCP_OPTION_BYTES + 1)
)
TCP_OPTIONS_PATTERN = (
    "^(?:01|080A(?<stamps>.{16})|0204(?<mss>.{4})|(?<sack>0402)|0303(?<shift>..)"
    f"|(?!00|02|03|04|08)..(?:{_OPTION_LENGTH_AND_DATA_PATTERN}))*.*"
)
TCP_OPTION_FIELDS = ("mss", "sack", "stamps", "shift")

# Matches the longest run of zero groups in an IPv6 address, or the leftmost one on a tie.
LONGEST_ZERO_RUN_PATTERN = r"^(.*?)(?:^|:)(0(?::0)++)(?!.*:\2:0)(?::|$)"
IPV4_MAPPED_PREFIX = "00000000000000000000FFFF"


def read_hex(header_col: str, offset: int, num_bytes: int) -> Column:
    """Read ``num_bytes`` bytes of a header as a hex string, or fewer if the frame is truncated."""
    return expr(f"hex(substring(frame, {header_col} + {offset + 1}, {num_bytes}))")


def lower_hex(hex_str: Column) -> Column:
    """Convert a short hex string to lowercase.

    The first ``lower()`` call in a JVM initializes Spark's Unicode case tables, blocking every task on a new executor
    for seconds. ``translate`` avoids this but costs five times as much per digit, so it is too slow for whole frames.
    """
    return translate(hex_str, "ABCDEF", "abcdef")


def hex_to_long(hex_str: Column) -> Column:
    """Parse a hex string as a bigint, returning null if it is empty."""
    return conv(hex_str, 16, 10).cast("long")


def read_uint(header_col: str, offset: int, num_bytes: int) -> Column:
    """Read a big-endian unsigned integer of up to seven bytes as a bigint."""
    return hex_to_long(read_hex(header_col, offset, num_bytes))


def mac_address(hex_str: Column) -> Column:
    """Format six hex-encoded bytes as a lowercase, colon-separated MAC address."""
    return lower_hex(regexp_replace(hex_str, "..(?!$)", "$0:"))


def format_ipv4_address(hex_str: Column) -> Column:
    """Format the last four bytes of a hex string as a dotted-decimal IPv4 address."""
    return concat_ws(
        ".", *(conv(hex_str.substr(start, 2), 16, 10) for start in (-8, -6, -4, -2))
    )


def format_ipv6_address(hex_str: Column) -> Column:
    """Format 16 hex-encoded bytes as an IPv6 address in RFC 5952 canonical form."""
    groups = regexp_replace(
        regexp_replace(hex_str, ".{4}(?!$)", "$0:"), r"\b0{1,3}", ""
    )
    compressed = lower_hex(regexp_replace(groups, LONGEST_ZERO_RUN_PATTERN, "$1::"))
    ipv4_mapped = concat(lit("::ffff:"), format_ipv4_address(hex_str))
    return when(hex_str.startswith(IPV4_MAPPED_PREFIX), ipv4_mapped).otherwise(
        compressed
    )


def format_tcp_flags(flags: Column) -> Column:
    """Format a TCP flags byte as a string, such as ``[SYN, ACK]``."""
    flag_names = (
        when(flags.bitwiseAND(1 << bit) != 0, name)
        for bit, name in enumerate(TCP_FLAGS)
    )
    return concat(lit("["), concat_ws(", ", *flag_names), lit("]"))


def parse_tcp_options(options: Column) -> Column:
    """Parse TCP options into an array of hex strings in ``TCP_OPTION_FIELDS`` order. Absent options are empty."""
    replacement = ",".join(f"${{{name}}}" for name in TCP_OPTION_FIELDS)
    return split(regexp_replace(F.hex(options), TCP_OPTIONS_PATTERN, replacement), ",")
