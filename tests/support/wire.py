"""Build frames and capture files byte by byte."""

import struct
from ipaddress import ip_address

FIN, SYN, RST, PSH, ACK = 1, 2, 4, 8, 16
SYN_OPTIONS = bytes.fromhex("020405b4 0402 080a0000006400000000 01 030309")


def tcp(
    sport=40000,
    dport=5001,
    seq=1000,
    ack=0,
    flags=ACK,
    window=100,
    options=b"",
    payload=b"",
):
    options += bytes(-len(options) % 4)
    header = struct.pack(
        ">HHIIBBHI",
        sport,
        dport,
        seq,
        ack,
        (5 + len(options) // 4) << 4,
        flags,
        window,
        0,
    )
    return 6, header + options + payload


def udp(sport=6000, dport=6001, payload=b""):
    return 17, struct.pack(">HHHH", sport, dport, 8 + len(payload), 0) + payload


def ipv6_extension(header_type, inner, ext_len=0):
    """Prepend an IPv6 extension header of ``8 * (ext_len + 1)`` bytes to ``inner``."""
    return header_type, bytes([inner[0], ext_len]) + bytes(6 + 8 * ext_len) + inner[1]


def ipv6_fragment(inner, offset):
    return 44, struct.pack(">BBHI", inner[0], 0, offset << 3 | 1, 7) + inner[1]


def ipv4(inner, src="10.0.0.1", dst="10.0.0.2", options=b"", fragment_bits=0):
    header_len = 20 + len(options)
    header = struct.pack(
        ">BBHHHBBH",
        0x40 | header_len // 4,
        0,
        header_len + len(inner[1]),
        1,
        fragment_bits,
        64,
        inner[0],
        0,
    )
    return (
        0x0800,
        header + ip_address(src).packed + ip_address(dst).packed + options + inner[1],
    )


def ipv6(inner, src="2001:db8::1", dst="fe80::2"):
    header = struct.pack(">IHBB", 6 << 28, len(inner[1]), inner[0], 64)
    return 0x86DD, header + ip_address(src).packed + ip_address(dst).packed + inner[1]


def arp(operation=1):
    return 0x0806, bytes.fromhex(
        f"0001 0800 06 04 000{operation} 0200000000a1 0a000001 000000000000 0a000002"
    )


def ethernet(inner, tags=()):
    vlan_headers = b"".join(struct.pack(">HH", tag, 7) for tag in tags)
    return (
        bytes.fromhex("ffffffffffff 0200000000a1")
        + vlan_headers
        + struct.pack(">H", inner[0])
        + inner[1]
    )


def pcap(frames, order="<", nanoseconds=False, link_layer=1, times=None):
    """Build a classic pcap file. ``times`` are microsecond or nanosecond offsets from a fixed epoch second."""
    magic = 0xA1B23C4D if nanoseconds else 0xA1B2C3D4
    records = (
        struct.pack(order + "4I", 1_700_000_000, ticks, len(frame), max(len(frame), 60))
        + frame
        for frame, ticks in zip(frames, times or range(len(frames)))
    )
    return struct.pack(
        order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link_layer
    ) + b"".join(records)


def block(block_type, body, order="<"):
    length = struct.pack(order + "I", 12 + len(body) + -len(body) % 4)
    return (
        struct.pack(order + "I", block_type)
        + length
        + body
        + bytes(-len(body) % 4)
        + length
    )


def section(order="<"):
    return block(0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1), order)


def interface(order="<", link_layer=1, resolution=None, offset=None):
    options = (
        b"" if resolution is None else struct.pack(order + "HHB3x", 9, 1, resolution)
    )
    options += b"" if offset is None else struct.pack(order + "HHq", 14, 8, offset)
    return block(1, struct.pack(order + "HHI", link_layer, 0, 0) + options, order)


def packet_block(frame, ticks=0, on=0, order="<"):
    header = struct.pack(
        order + "5I", on, ticks >> 32, ticks & 0xFFFFFFFF, len(frame), len(frame)
    )
    return block(6, header + frame, order)
