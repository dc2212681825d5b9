"""Pure-Python reference implementation that computes the expected ingest outcome of each dump and capture file."""

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from datetime import date, timedelta

from tests.support import plain_captures
from tests.support.tables import read_stored_rows

LONG_FIELDS = {
    "Seq": "seq",
    "Ack": "ack",
    "Win": "window_size",
    "TSval": "tsval",
    "TSecr": "tsecr",
}
INT_FIELDS = {"Len": "payload_length", "MSS": "mss", "WS": "window_scale"}


@dataclass
class IngestOutcome:
    status: str
    lines_read: int
    packets: list = field(default_factory=list)
    rejects: list = field(default_factory=list)


def _parse_int(text, bits, pattern="[+-]?[0-9]+"):
    return (
        int(text)
        if re.fullmatch(pattern, text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def parse_dump_line(line):
    """Parse a dump line into packet fields, or return the reject reason if it is invalid."""
    tokens = line.split()
    if len(tokens) < 10:
        return "too_few_tokens"
    if "→" not in tokens:
        return "no_arrow"
    packet_number, timestamp, src_ip, _, dst_ip, protocol, length = tokens[:7]
    is_valid_timestamp = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", timestamp
    ) and math.isfinite(float(timestamp))
    if _parse_int(packet_number, 64) is None or not is_valid_timestamp:
        return "bad_header"
    columns = LONG_FIELDS | INT_FIELDS
    pairs = (token.split("=", 1) for token in tokens if "=" in token)
    parsed_fields = [
        (columns[key], _parse_int(text, 64 if key in LONG_FIELDS else 32))
        for key, text in pairs
        if key in columns
    ]
    if any(value is None for _, value in parsed_fields):
        return "bad_field"
    triples = (" ".join(tokens[start : start + 3]) for start in range(len(tokens)))
    ports = next(
        (triple for triple in triples if re.fullmatch("[0-9]+ → [0-9]+", triple)), " → "
    ).split(" → ")
    return {
        "packet_number": int(packet_number),
        "timestamp_seconds": float(timestamp),
        "src_ip": src_ip,
        "dst_ip": dst_ip,
        "protocol": protocol,
        "total_length": _parse_int(length, 32, "[0-9]+"),
        "tcp_flags": next((token for token in reversed(tokens) if token[0] == "["), ""),
        "sack_perm": "SACK_PERM" in tokens,
        "src_l4_port": _parse_int(ports[0], 32),
        "dst_l4_port": _parse_int(ports[1], 32),
        **dict.fromkeys(columns.values()),
        **dict(parsed_fields),
    }


def _parse_capture_point(file_name, port_ids):
    """Derive the capture point columns from a file name, or return the reject reason."""
    match = re.match("([^-]*)-([^_]*)", file_name)
    if not match or not re.fullmatch(
        "[0-9]{1,9}", digits := "".join(match[2].split("eth"))
    ):
        return "bad_file_name"
    if (match[1], int(digits)) not in port_ids:
        return "unknown_port"
    direction, port_column = (
        ("in", "dst_port_id") if "_in" in file_name else ("out", "src_port_id")
    )
    defaults = {"src_port_id": None, "dst_port_id": None}
    return {
        **defaults,
        "capture_file": file_name,
        "capture_direction": direction,
        port_column: port_ids[match[1], int(digits)],
    }


def _outcome(file_name, capture_point, records):
    """Build the ingest outcome for one file.

    ``records`` holds a ``(line_number, line, result)`` tuple per line or frame, where ``result`` is
    the packet fields, a reject reason, or None.
    """
    if isinstance(capture_point, str):
        reject = {
            "file_name": file_name,
            "line_number": 0,
            "line": None,
            "reason": capture_point,
        }
        return IngestOutcome(
            "skipped" if capture_point == "unknown_port" else "failed",
            len(records),
            rejects=[reject],
        )
    outcome = IngestOutcome("loaded", len(records))
    for line_number, line, result in records:
        if isinstance(result, str):
            outcome.rejects.append(
                {
                    "file_name": file_name,
                    "line_number": line_number,
                    "line": line,
                    "reason": result,
                }
            )
        elif result:
            outcome.packets.append(
                {**result, **capture_point, "line_number": line_number}
            )
    return outcome


def read_port_ids(data_dir):
    switch_names = {
        switch["id"]: switch["name"]
        for switch in read_stored_rows(data_dir, "switches")
    }
    return {
        (switch_names.get(port["switch_id"]), port["port_number"]): port["id"]
        for port in read_stored_rows(data_dir, "ports")
    }


def dump_outcomes(data_dir, port_ids=None):
    port_ids, lines_by_file = port_ids or read_port_ids(data_dir), {}
    for row in read_stored_rows(data_dir, "dump_lines"):
        if row["dump_file"].endswith(".txt"):
            lines = lines_by_file.setdefault(row["dump_file"], [])
            if row["line"] is not None:
                lines.append(
                    (row["line_number"], row["line"], parse_dump_line(row["line"]))
                )
    return {
        file_name: _outcome(file_name, _parse_capture_point(file_name, port_ids), lines)
        for file_name, lines in lines_by_file.items()
    }


def capture_outcomes(data_dir, port_ids=None):
    port_ids = port_ids or read_port_ids(data_dir)
    outcomes = {}
    for capture in plain_captures.captures(data_dir):
        file_name = capture["capture_file"]
        capture_point = _parse_capture_point(file_name, port_ids)
        if capture["state"] != "ok" and not isinstance(capture_point, str):
            capture_point = "bad_capture"
        outcomes[file_name] = _outcome(
            file_name,
            capture_point,
            [(None, None, row["protocol"] and row) for row in capture["frames"]],
        )
    return outcomes


def compute_all_outcomes(data_dir):
    return dump_outcomes(data_dir) | capture_outcomes(data_dir)


def packets_of(outcomes):
    return [row for outcome in outcomes.values() for row in outcome.packets]


def get_rejects(outcomes):
    return [row for outcome in outcomes.values() for row in outcome.rejects]


def get_file_statuses(outcomes):
    return [
        {
            "file_name": file_name,
            "status": outcome.status,
            "lines_read": outcome.lines_read,
            "rows_loaded": len(outcome.packets),
        }
        for file_name, outcome in outcomes.items()
    ]


def reference_merged_frames(data_dir):
    """Yield the frames of successfully loaded captures, numbered in timestamp order per switch and day."""
    port_ids = read_port_ids(data_dir)
    outcomes = capture_outcomes(data_dir)
    frame_counts = Counter()
    ports_by_id = {port_id: port for port, port_id in port_ids.items()}
    loaded_frames = (
        row
        for row in plain_captures.frames(data_dir)
        if outcomes[row["capture_file"]].status == "loaded"
    )
    for frame in sorted(
        loaded_frames,
        key=lambda frame: (
            frame["epoch_ns"],
            frame["capture_file"],
            frame["packet_number"],
        ),
    ):
        capture_point = _parse_capture_point(frame["capture_file"], port_ids)
        switch, port_number = ports_by_id[
            capture_point["src_port_id"] or capture_point["dst_port_id"]
        ]
        day = date(1970, 1, 1) + timedelta(frame["epoch_ns"] // (86_400 * 10**9))
        frame_counts[switch, day] += 1
        yield frame | {
            "switch_name": switch,
            "capture_day": day,
            "frame_number": frame_counts[switch, day],
            "interface_name": f"{switch}-eth{port_number}_{capture_point['capture_direction']}",
            "frame_crc32": zlib.crc32(bytes.fromhex(frame["frame_hex"])),
        }
