"""Column expressions that encode pcapng blocks. All blocks are big-endian."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, lpad, pmod, substring, unhex

from hopscope.sources.containers import (
    END_OF_OPTIONS,
    INTERFACE_BLOCK,
    NAME_OPTION,
    OFFSET_OPTION,
    PACKET_BLOCK,
    RESOLUTION_OPTION,
    SECTION_BLOCK,
)

# Byte-order magic, version 1.0, and an unspecified section length.
SECTION_HEADER_BODY = bytes.fromhex("1a2b3c4d 0001 0000 ffffffffffffffff")
NANOSECOND_RESOLUTION = bytes([9])
NO_SNAPSHOT_LIMIT = 0


def _encode_uint(value: Column | int, num_bytes: int) -> Column:
    return unhex(lpad(F.hex(lit(value).cast("long")), 2 * num_bytes, "0"))


def _pad_to_32_bits(data: Column) -> Column:
    return concat(data, substring(lit(bytes(3)), 1, pmod(-length(data), lit(4))))


def _encode_option(code: int, value: Column) -> Column:
    return concat(
        _encode_uint(code, 2), _encode_uint(length(value), 2), _pad_to_32_bits(value)
    )


def _encode_block(block_type: int, body: Column) -> Column:
    block_length = _encode_uint(length(body) + 12, 4)
    return concat(_encode_uint(block_type, 4), block_length, body, block_length)


def encode_section_header_block() -> Column:
    """Encode the Section Header Block that starts a pcapng file."""
    return _encode_block(SECTION_BLOCK, lit(SECTION_HEADER_BODY))


def encode_interface_block(
    name: Column, link_type: Column, ts_offset_seconds: Column
) -> Column:
    """Encode an Interface Description Block with nanosecond timestamps relative to Unix time ``ts_offset_seconds``."""
    options = {
        NAME_OPTION: name.cast("binary"),
        RESOLUTION_OPTION: lit(NANOSECOND_RESOLUTION),
        OFFSET_OPTION: _encode_uint(ts_offset_seconds, 8),
        END_OF_OPTIONS: lit(b""),
    }
    fields = (
        _encode_uint(link_type, 2),
        _encode_uint(0, 2),
        _encode_uint(NO_SNAPSHOT_LIMIT, 4),
    )
    return _encode_block(
        INTERFACE_BLOCK,
        concat(*fields, *map(_encode_option, options, options.values())),
    )


def encode_packet_block(
    interface_id: Column, timestamp: Column, total_length: Column, frame: Column
) -> Column:
    """Encode a frame as an Enhanced Packet Block. ``timestamp`` uses the interface's resolution and offset."""
    fields = (
        _encode_uint(interface_id, 4),
        _encode_uint(timestamp, 8),
        _encode_uint(length(frame), 4),
        _encode_uint(total_length, 4),
    )
    return _encode_block(PACKET_BLOCK, concat(*fields, _pad_to_32_bits(frame)))
