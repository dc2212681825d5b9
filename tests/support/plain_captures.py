"""Pure-Python reference implementation of byte-level pcap and pcapng decoding."""

import io
from fractions import Fraction
from functools import cache
from ipaddress import IPv4Address, IPv6Address

from tests.support.tables import read_stored_rows

UNDECODED_FIELDS = dict.fromkeys(
    "protocol src_ip dst_ip src_l4_port dst_l4_port payload_length raw_seq raw_ack raw_window "
    "mss tsval tsecr window_scale seq ack window_size".split()
) | {"tcp_flags": "", "sack_perm": False}


class CorruptCaptureError(Exception):
    pass


def _require(condition):
    if not condition:
        raise CorruptCaptureError


def _take(stream, size):
    data = stream.read(size)
    _require(len(data) == size)
    return data


def _read_uint(data, start, size, order="big"):
    return int.from_bytes(data[start : start + size], order)


def _iter_pcap_records(content):
    order = "big" if content[0] == 0xA1 else "little"
    stream = io.BytesIO(content)
    header = _take(stream, 24)
    ns_per_tick = 1 if _read_uint(header, 0, 4, order) == 0xA1B23C4D else 1000
    while stream.tell() < len(content):
        record_header = _take(stream, 16)
        seconds, ticks, captured_len, original_len = (
            _read_uint(record_header, start, 4, order) for start in (0, 4, 8, 12)
        )
        yield seconds * 10**9 + ticks * ns_per_tick, _read_uint(
            header, 20, 4, order
        ), original_len, _take(stream, captured_len)


def _iter_pcapng_records(content):
    while content:
        if content[:4] == b"\n\r\r\n":
            _require(content[8:12].hex() in ("1a2b3c4d", "4d3c2b1a"))
            order, interfaces = "big" if content[8] == 0x1A else "little", []
        block_type = _read_uint(content, 0, 4, order)
        length = _read_uint(content, 4, 4, order)
        _require(
            12 <= length <= len(content)
            and length % 4 == 0
            and _read_uint(content, length - 4, 4, order) == length
        )
        body, content = content[8 : length - 4], content[length:]
        _require(len(body) >= {0x0A0D0D0A: 16, 1: 8, 6: 20}.get(block_type, 0))
        if block_type == 1:
            options, rest = {9: b"\x06", 14: b""}, body[8:]
            while _read_uint(rest, 0, 2, order):
                size = _read_uint(rest, 2, 2, order)
                options[_read_uint(rest, 0, 2, order)], rest = (
                    rest[4 : 4 + size],
                    rest[4 + (size + 3) // 4 * 4 :],
                )
            is_base2, exponent = divmod(options[9][0], 128)
            resolution = Fraction(1, (2 if is_base2 else 10) ** exponent)
            interfaces.append(
                (
                    _read_uint(body, 0, 2, order),
                    resolution,
                    int.from_bytes(options[14], order, signed=True),
                )
            )
        elif block_type == 6:
            interface_id, ts_high, ts_low, captured_len, original_len = (
                _read_uint(body, start, 4, order) for start in range(0, 20, 4)
            )
            _require(interface_id < len(interfaces) and 20 + captured_len <= len(body))
            link_layer, resolution, offset = interfaces[interface_id]
            yield (
                (ts_high * 2**32 + ts_low) * resolution + offset
            ) * 10**9 // 1, link_layer, original_len, body[20 : 20 + captured_len]


def _decode_tcp(segment):
    flag_names = ["FIN", "SYN", "RST", "PSH", "ACK", "URG", "ECE", "CWR"]
    flags = [name for bit, name in enumerate(flag_names) if segment[13] >> bit & 1]
    fields = {
        "tcp_flags": f"[{', '.join(flags)}]",
        "raw_seq": _read_uint(segment, 4, 4),
        "raw_ack": _read_uint(segment, 8, 4) if "ACK" in flags else None,
        "raw_window": _read_uint(segment, 14, 2),
    }
    options = segment[20 : segment[12] // 16 * 4].lstrip(b"\x01")
    while len(options) > 1 and options[0] and 2 <= options[1] <= len(options):
        kind, size = options[:2]
        if size != {2: 4, 3: 3, 4: 2, 8: 10}.get(kind, size):
            break
        fields |= {
            2: {"mss": _read_uint(options, 2, 2)},
            3: {"window_scale": 2 ** min(_read_uint(options, 2, 1), 14)},
            4: {"sack_perm": True},
            8: {"tsval": _read_uint(options, 2, 4), "tsecr": _read_uint(options, 6, 4)},
        }.get(kind, {})
        options = options[size:].lstrip(b"\x01")
    return fields


def _decode_transport(protocol_number, data, declared_len):
    protocol, min_header_len = {
        6: ("TCP", 20),
        17: ("UDP", 8),
        1: ("ICMP", 4),
        58: ("ICMPv6", 4),
    }.get(protocol_number, (None, 0))
    if not protocol or len(data) < min_header_len:
        return {}
    fields = {"protocol": protocol}
    if min_header_len > 4:
        start, end = (
            (data[12] // 16 * 4, declared_len)
            if protocol == "TCP"
            else (8, _read_uint(data, 4, 2))
        )
        fields |= {
            "src_l4_port": _read_uint(data, 0, 2),
            "dst_l4_port": _read_uint(data, 2, 2),
        }
        fields |= {
            "payload_length": end - start if end >= start else None,
            "payload": data[start : max(end, 0)],
        }
    return fields | (_decode_tcp(data) if protocol == "TCP" else {})


def _format_ipv6(packed):
    address = IPv6Address(packed)
    return f"::ffff:{address.ipv4_mapped}" if address.ipv4_mapped else str(address)


def decoded(frame):
    ethertype, data = _read_uint(frame, 12, 2), frame[14:]
    while ethertype in (0x8100, 0x88A8) and len(data) >= 4:
        ethertype, data = _read_uint(data, 2, 2), data[4:]
    if ethertype == 0x0800 and len(data) >= 20:
        header_len = data[0] % 16 * 4
        l4_fields = (
            {}
            if _read_uint(data, 6, 2) % 8192
            else _decode_transport(
                data[9], data[header_len:], _read_uint(data, 2, 2) - header_len
            )
        )
        src_ip, dst_ip = (
            str(IPv4Address(data[start : start + 4])) for start in (12, 16)
        )
        return {"protocol": "IPv4", "src_ip": src_ip, "dst_ip": dst_ip} | l4_fields
    if ethertype == 0x86DD and len(data) >= 40:
        next_header, offset = data[6], 40
        while next_header in (0, 43, 44, 60) and offset + 8 <= len(data):
            if next_header == 44:
                next_header = (
                    None if _read_uint(data, offset + 2, 2) >> 3 else data[offset]
                )
                offset = offset + 8
            else:
                next_header = data[offset]
                offset = offset + 8 + 8 * data[offset + 1]
        l4_fields = _decode_transport(
            next_header, data[offset:], _read_uint(data, 4, 2) + 40 - offset
        )
        return {
            "protocol": "IPv6",
            "src_ip": _format_ipv6(data[8:24]),
            "dst_ip": _format_ipv6(data[24:40]),
        } | l4_fields
    protocol = "ARP" if ethertype == 0x0806 and len(data) >= 28 else "ETH"
    return {
        "protocol": protocol,
        "src_ip": frame[6:12].hex(":"),
        "dst_ip": frame[:6].hex(":"),
    }


def _make_relative(frames):
    flows = {}
    for row in frames:
        if row["protocol"] == "TCP":
            endpoints = (row["src_ip"], row["src_l4_port"]), (
                row["dst_ip"],
                row["dst_l4_port"],
            )
            flows.setdefault(endpoints, []).append(row)
    base_seqs = {
        endpoints: rows[0]["raw_seq"] - ("SYN" not in rows[0]["tcp_flags"])
        for endpoints, rows in flows.items()
    }
    for endpoints, rows in flows.items():
        acks = [row["raw_ack"] for row in rows if row["raw_ack"] is not None]
        scale = 1
        for row in rows:
            row["seq"] = (row["raw_seq"] - base_seqs[endpoints]) % 2**32
            if row["raw_ack"] is not None:
                row["ack"] = (
                    row["raw_ack"] - base_seqs.get(endpoints[::-1], acks[0] - 1)
                ) % 2**32
            if "SYN" in row["tcp_flags"]:
                row["window_size"], scale = row["raw_window"], row["window_scale"] or 1
            else:
                row["window_size"] = row["raw_window"] * scale


def read_capture(name, content):
    """Return a capture's file-level metadata along with its fully decoded ``frames``."""
    is_pcap = content[:4].hex() in ("a1b2c3d4", "d4c3b2a1", "a1b23c4d", "4d3cb2a1")
    container = "pcap" if is_pcap else "pcapng" if content[:4] == b"\n\r\r\n" else None
    records = []
    state = "ok" if container else "foreign" if content else "empty"
    try:
        for record in (_iter_pcap_records if is_pcap else _iter_pcapng_records)(
            content if container else b""
        ):
            records.append(record)
    except CorruptCaptureError:
        state = "damaged"
    frames = [
        {
            "capture_file": name,
            "packet_number": packet_number,
            "epoch_ns": epoch_ns,
            "timestamp_seconds": float(epoch_ns - records[0][0]) / 1e9,
            "link_layer": link_layer,
            "captured_length": len(frame),
            "total_length": original_len,
            "frame_hex": frame.hex(),
            **UNDECODED_FIELDS,
            **(decoded(frame) if link_layer == 1 and len(frame) >= 14 else {}),
        }
        for packet_number, (epoch_ns, link_layer, original_len, frame) in enumerate(
            records, start=1
        )
    ]
    _make_relative(frames)
    timestamps = [record[0] for record in records]
    return {
        "capture_file": name,
        "size_bytes": len(content),
        "container": container,
        "state": state,
        "frame_count": len(frames),
        "first_ns": min(timestamps, default=None),
        "last_ns": max(timestamps, default=None),
        "frames": frames,
    }


@cache
def captures(data_dir):
    files = (
        (row["capture_file"], row["content"])
        for row in read_stored_rows(data_dir, "capture_files")
    )
    return [
        read_capture(name, content)
        for name, content in files
        if name.endswith((".pcap", ".pcapng"))
    ]


def frames(data_dir, container=None):
    matching_captures = (
        capture
        for capture in captures(data_dir)
        if container in (None, capture["container"])
    )
    return [frame for capture in matching_captures for frame in capture["frames"]]
