"""Pure-Python reference implementation of TCP stream reassembly and HTTP and TLS parsing."""

import io
import re
import zlib
from collections import defaultdict
from functools import cache
from itertools import count, takewhile

from tests.support import plain_captures
from tests.support.tables import read_stored_rows

STREAM_KEY = ("capture_file", "src_ip", "dst_ip", "src_l4_port", "dst_l4_port")
TOKEN_PATTERN = rb"[\w!#$%&'*+.^`|~-]+"
HEADER_FIELDS_PATTERN = rb"((?:%s:[^\r\n]*\r\n)*)\r\n" % TOKEN_PATTERN
REQUEST_PATTERN = re.compile(
    rb"(?:\r\n)*((%s) ([!-~\x80-\xff]+) HTTP/1\.\d\r\n)%s"
    % (TOKEN_PATTERN, HEADER_FIELDS_PATTERN)
)
RESPONSE_PATTERN = re.compile(
    rb"(?:\r\n)*(HTTP/1\.\d (\d{3})( [^\r\n]*)?\r\n)%s" % HEADER_FIELDS_PATTERN
)
CHUNK_HEADER_PATTERN = re.compile(rb"([\da-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


@cache
def streams(data_dir):
    """Return each stream's frames and a mapping from stream position to (byte, timestamp)."""
    frames_by_stream, result = defaultdict(list), {}
    for file in read_stored_rows(data_dir, "payload_captures"):
        for frame in plain_captures.read_capture(file["capture_file"], file["content"])[
            "frames"
        ]:
            if frame["protocol"] == "TCP" and file["capture_file"].endswith(
                (".pcap", ".pcapng")
            ):
                frames_by_stream[tuple(frame[name] for name in STREAM_KEY)].append(
                    frame
                )
    for stream_key, frames in frames_by_stream.items():
        byte_map, seq = {}, frames[0]["seq"]
        for frame in frames:
            candidates = (
                frame["seq"] + (seq // 2**32 + wraps) * 2**32 for wraps in (1, 0, -1)
            )
            seq = min(candidates, key=lambda candidate: abs(candidate - seq))
            for position, byte in enumerate(
                frame["payload"], start=seq + ("SYN" in frame["tcp_flags"])
            ):
                if position > 0:
                    byte_map.setdefault(position, (byte, frame["epoch_ns"]))
        if byte_map:
            result[stream_key] = frames, byte_map
    return result


def summaries(data_dir):
    for stream_key, (frames, byte_map) in streams(data_dir).items():
        positions = sorted(byte_map)
        gaps = sum(
            position > 1 and position - 1 not in byte_map for position in positions
        )
        contiguous_bytes = sum(
            position == rank for rank, position in enumerate(positions, start=1)
        )
        crc = zlib.crc32(bytes(byte_map[position][0] for position in positions))
        yield *stream_key, sum(bool(frame["payload"]) for frame in frames), gaps, len(
            byte_map
        ), contiguous_bytes, crc


def _reassemble_conversations(data_dir):
    """Yield each stream key with the bytes and timestamps of both directions, up to the first gap in each."""

    def get_prefix(stream_key):
        byte_map = streams(data_dir).get(stream_key, (None, {}))[1]
        entries = list(takewhile(bool, map(byte_map.get, count(1))))
        return bytes(byte for byte, _ in entries), [
            timestamp for _, timestamp in entries
        ]

    for stream_key in streams(data_dir):
        file, src_ip, dst_ip, src_port, dst_port = stream_key
        reverse_keys = [
            key
            for key in streams(data_dir)
            if key[1:] == (dst_ip, src_ip, dst_port, src_port)
        ]
        yield stream_key, get_prefix(stream_key), get_prefix(
            min(reverse_keys, key=lambda key: (key[0] != file, key), default=None)
        )


def _get_header_values(head_match, name):
    return [
        value.strip(b" \t")
        for value in re.findall(rb"(?im)^%s:([^\r]*)" % name, head_match[4])
    ]


def _measure_body(content, head_match, is_response):
    """Return the body size in bytes and the next message's offset, which is past the end if none can follow."""
    offset = head_match.end()
    past_end = len(content) + 1
    size = 0
    encodings = _get_header_values(head_match, b"transfer-encoding")
    lengths = _get_header_values(head_match, b"content-length")
    if re.search(rb"(?i)(^|,)[ \t]*chunked[ \t,]*$", b",".join(encodings)):
        while chunk := CHUNK_HEADER_PATTERN.match(content, offset):
            offset = chunk.end() + int(chunk[1], 16)
            if offset == chunk.end():
                trailers = re.compile(HEADER_FIELDS_PATTERN).match(content, offset)
                return size, trailers.end() if trailers else past_end
            size += len(content[chunk.end() : offset])
            offset = offset + 2 if content[offset : offset + 2] == b"\r\n" else past_end
        return size, past_end
    if lengths and not encodings:
        length_values = {item.strip() for item in b",".join(lengths).split(b",")} - {
            b""
        }
        if (
            not all(map(bytes.isdigit, length_values))
            or len(sizes := set(map(int, length_values))) != 1
        ):
            return 0, past_end
        return len(content[offset : offset + min(sizes)]), min(
            offset + min(sizes), past_end
        )
    return (
        (len(content) - offset, past_end)
        if is_response
        else (0, past_end if encodings else offset)
    )


def http_transactions(data_dir):
    for (
        stream_key,
        (client_data, client_times),
        (server_data, server_times),
    ) in _reassemble_conversations(data_dir):
        number = request_offset = response_offset = 0
        while request := REQUEST_PATTERN.match(client_data, request_offset):
            number, (request_bytes, request_offset), response_fields = (
                number + 1,
                _measure_body(client_data, request, False),
                (None,) * 3,
            )
            while (
                response := RESPONSE_PATTERN.match(server_data, response_offset)
            ) and b"101" != response[2] < b"200":
                response_offset = response.end()
            if response and (status := int(response[2])) != 101:
                size, response_offset = _measure_body(server_data, response, True)
                if request[2] == b"HEAD" or status in (204, 304):
                    size, response_offset = 0, response.end()
                if request[2] == b"CONNECT" and status < 300:
                    size, response_offset = 0, len(server_data)
                response_fields = (
                    status,
                    size,
                    server_times[response.start(1)] - client_times[request.start(1)],
                )
            method, target = (part.decode("latin-1") for part in request.group(2, 3))
            host = next(
                (
                    value.lower().decode("latin-1")
                    for value in _get_header_values(request, b"host")
                ),
                None,
            )
            yield *stream_key, number, method, target, host, request_bytes, *response_fields


def _read(source, size):
    if len(content := source.read(size)) < size:
        raise EOFError
    return content


def _read_vector(source, length_size):
    return _read(source, int.from_bytes(_read(source, length_size)))


def _parse_tlv_list(content, type_size, length_size):
    source, entries = io.BytesIO(content), []
    if int.from_bytes(_read(source, 2)) != len(content) - 2:
        raise EOFError
    while source.tell() < len(content):
        entries.append(
            (
                int.from_bytes(_read(source, type_size)),
                _read_vector(source, length_size),
            )
        )
    return entries


def _parse_tls_hello(content, hello_type):
    """Return the SNI and ALPN protocols of a ClientHello, or the version and cipher suite of a ServerHello.

    Return None unless the stream starts with a complete hello of type ``hello_type``.
    """
    source, message = io.BytesIO(content), b""
    try:
        while (
            len(message) < 4 + int.from_bytes(message[1:4])
            and _read(source, 3)[0] == 22
        ):
            message += _read_vector(source, 2)
        body = io.BytesIO(_read_vector(io.BytesIO(message[1:]), 3))
        version, _ = _read(body, 34)[:2], _read_vector(body, 1)
        if message[0] != hello_type:
            return None
        cipher_suites, _ = (
            (_read_vector(body, 2), _read_vector(body, 1))
            if hello_type == 1
            else (_read(body, 2), _read(body, 1))
        )
        extensions = dict(reversed(_parse_tlv_list(body.read() or bytes(2), 2, 2)))
        if hello_type == 2:
            return int.from_bytes(extensions.get(43, version)), int.from_bytes(
                cipher_suites
            )
        sni = dict(reversed(_parse_tlv_list(extensions.get(0, bytes(2)), 1, 2))).get(0)
        protocols = (
            b",".join(name for _, name in _parse_tlv_list(extensions[16], 0, 1))
            if 16 in extensions
            else None
        )
        return [
            None if value is None else value.decode("latin-1")
            for value in (sni and sni.lower(), protocols)
        ]
    except EOFError:
        return None


def tls_handshakes(data_dir):
    for stream_key, (client_data, _), (server_data, _) in _reassemble_conversations(
        data_dir
    ):
        if not (client_hello := _parse_tls_hello(client_data, 1)):
            continue
        if server_hello := _parse_tls_hello(server_data, 2):
            yield *stream_key, *client_hello, "accepted", *server_hello, None
        elif re.match(rb"(?s)\x15..\x00\x02..", server_data):
            yield *stream_key, *client_hello, "refused", None, None, server_data[6]
        else:
            yield *stream_key, *client_hello, "unanswered", None, None, None
