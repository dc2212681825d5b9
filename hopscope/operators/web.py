"""Parse HTTP/1.x requests and their responses from reassembled streams on any port.

Message boundaries depend on each message's framing (RFC 9112), so a task parses a stream, or one split of a long stream
(see :mod:`~hopscope.operators.legs`), sequentially. It holds one stream chunk at a time and skips message bodies.
"""

import re
import sys
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from math import inf
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    decode,
    substring,
    try_subtract,
)

from hopscope.operators.legs import (
    ENDED,
    SPLIT_KEYS,
    MET,
    OVERRAN,
    SplitParser,
    parse_in_splits,
    walk_whole,
)
from hopscope.operators.reassembly import (
    STREAM_KEYS,
    STREAM_KEY_SCHEMA,
    RANGE_BYTES,
    reverse_stream_keys,
    with_reply_file,
)
from hopscope.plans.lineage import scratch_table
from hopscope.plans.streamed import Transform, map_sorted_rows
from hopscope.schemas import ENDPOINT_COLUMNS

# RFC 9112 grammar, for bytes decoded as Latin-1.
TOKEN_PATTERN = r"[-!#$%&'*+.^_`|~0-9A-Za-z]++"
REQUEST_LINE_PATTERN = re.compile(
    rf"({TOKEN_PATTERN}) ([^\x00-\x20\x7f]++) HTTP/1\.[0-9]\r\n"
)
STATUS_LINE_PATTERN = re.compile(r"HTTP/1\.[0-9] ([0-9]{3})(?: [^\r\n]*+)?\r\n")
FIELD_LINE_PATTERN = re.compile(rf"({TOKEN_PATTERN}):([^\r\n]*+)\r\n")
CHUNK_LINE_PATTERN = re.compile(r"([0-9A-Fa-f]++)[ \t]*+(?:;[^\r\n]*+)?\r\n")
LINE_END = "\r\n"
# Common message prefixes. These are heuristics for finding message boundaries and never reject a message.
REQUEST_START_PATTERN = (
    r"(?:GET|HEAD|POST|PUT|PATCH|DELETE|OPTIONS) [!-~]{1,999}+ HTTP/1\.[01]\r\n"
)
RESPONSE_START_PATTERN = r"HTTP/1\.[01] [1-5][0-9][0-9] "
# Request methods that change how the response is framed.
FRAMING_METHODS = ("HEAD", "CONNECT")
STREAM_CHUNK_COLUMNS = ("position", "content", "frame_offsets", "frame_times")
END_OF_STREAM = (inf, b"", [], [])
READ_AHEAD_CHUNKS = 64
REQUEST_SCHEMA = (
    "method string, target string, host string, request_bytes long, asked_ns long"
)
RESPONSE_SCHEMA = (
    "status int, response_bytes long, answered_ns long, guessed_head boolean"
)

HeaderFields = Mapping[str, list[str]]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_header_values(values: Iterable[str]) -> list[str]:
    """Split comma-separated header values into lowercase elements, dropping empty ones."""
    return [
        element
        for value in values
        for item in value.split(",")
        if (element := item.strip(" \t").lower())
    ]


def _parse_content_length(fields: HeaderFields) -> float | None:
    """Parse a Content-Length with any number of digits. Return None if it is missing, invalid or conflicting."""
    lengths = {
        element.lstrip("0")
        for element in _split_header_values(fields.get("content-length", ()))
    }
    if len(lengths) != 1 or not re.fullmatch("[0-9]*", digits := lengths.pop()):
        return None
    # Stream positions never reach 20 digits, and int() rejects strings with thousands of digits.
    return int(digits or 0) if len(digits) < 20 else inf


class BitSet:
    """A set of request numbers, stored as one bit each."""

    def __init__(self) -> None:
        self._bits = bytearray()

    def add(self, number: int) -> None:
        """Add ``number`` to the set."""
        self._bits += bytes(max(number // 8 + 1 - len(self._bits), 0))
        self._bits[number // 8] |= 1 << number % 8

    def __contains__(self, number: int) -> bool:
        return number // 8 < len(self._bits) and bool(
            self._bits[number // 8] >> number % 8 & 1
        )


class MessageReader:
    """Reads a split's stream chunks until ``stop``, a gap or malformed input, and records the split's ``outcome``."""

    def __init__(self, pieces: Iterator[tuple], start: int, stop: int | None) -> None:
        self._pieces = pieces
        self._next_position = start
        self._stop = stop
        self.outcome = None
        self._content = b""
        self._at = 0
        self._offsets = []
        self._times = []
        self._ahead = deque()

    def _finish(self, outcome: str = ENDED) -> None:
        self.outcome = self.outcome or outcome

    def _has_more(self) -> bool:
        if not self.outcome and self._at >= len(self._content):
            chunk = (
                self._ahead.popleft()
                if self._ahead
                else next(self._pieces, END_OF_STREAM)
            )
            position, content, self._offsets, self._times = chunk
            if position > self._next_position:
                self._finish(OVERRAN if self._next_position == self._stop else ENDED)
            else:
                self._content = (
                    content if self._stop is None else content[: self._stop - position]
                )
                self._at, self._next_position = (
                    self._next_position - position,
                    position + len(self._content),
                )
        return not self.outcome

    def _is_at_stop(self) -> bool:
        return self._at >= len(self._content) and self._next_position == self._stop

    def _line(self) -> str:
        parts = [b""]
        while not parts[-1].endswith(b"\n") and self._has_more():
            start, self._at = self._at, self._content.find(b"\n", self._at) + 1 or len(
                self._content
            )
            parts.append(self._content[start : self._at])
        return b"".join(parts).decode("latin-1")

    def _skip(self, num_bytes: float) -> int:
        skipped = 0
        while skipped < num_bytes and self._has_more():
            step = min(num_bytes - skipped, len(self._content) - self._at)
            skipped, self._at = skipped + step, self._at + step
        return skipped

    def _fields(self) -> HeaderFields | None:
        fields = {}
        while field_match := FIELD_LINE_PATTERN.fullmatch(line := self._line()):
            fields.setdefault(field_match[1].lower(), []).append(
                field_match[2].strip(" \t")
            )
        return fields if line == LINE_END else None

    def head(
        self, start_line_pattern: re.Pattern
    ) -> tuple[tuple[str, ...], HeaderFields, int | None] | None:
        """Return the next message's start-line groups, headers and first-byte time, or None if partial or malformed."""
        line, timestamp = LINE_END, None
        while line == LINE_END and not self._is_at_stop() and self._has_more():
            timestamp = self._times[bisect_right(self._offsets, self._at) - 1]
            line = self._line()
        if line == LINE_END:
            self._finish(MET)
        start_match = start_line_pattern.fullmatch(line)
        fields = start_match and self._fields()
        return None if fields is None else (start_match.groups(), fields, timestamp)

    def body(self, fields: HeaderFields, may_run_to_end: bool) -> int:
        """Skip the message body and return the number of body bytes captured, excluding chunked framing."""
        codings = fields.get("transfer-encoding")
        has_length = "content-length" in fields
        if codings and _split_header_values(codings)[-1:] == ["chunked"]:
            return self._chunks()
        if not codings and (length := _parse_content_length(fields)) is not None:
            return self._skip(length)
        if may_run_to_end and (codings or not has_length):
            return self._skip(inf)
        if codings or has_length:
            self._finish()
        return 0

    def _chunks(self) -> int:
        total_bytes = 0
        while size_match := CHUNK_LINE_PATTERN.fullmatch(self._line()):
            size = int(size_match[1], 16)
            if not size and self._fields() is not None:
                return total_bytes
            total_bytes += self._skip(size)
            if not size or self._line() != LINE_END:
                break
        self._finish()
        return total_bytes

    def _response_begins(self, bytes_ahead: float) -> bool:
        """Check, with bounded read-ahead, whether the split ends or a status line seems to start at ``bytes_ahead``."""
        target_position = (
            self._next_position - len(self._content) + self._at + bytes_ahead
        )
        if target_position == self._stop:
            return True
        while len(self._ahead) < READ_AHEAD_CHUNKS and (
            not self._ahead or self._ahead[-1][0] <= target_position
        ):
            self._ahead.append(next(self._pieces, END_OF_STREAM))
        buffered = [
            (self._next_position - len(self._content), self._content),
            *self._ahead,
        ]
        position, content, *_ = buffered[
            bisect_right(buffered, target_position, key=itemgetter(0)) - 1
        ]
        offset = target_position - position
        return offset < len(content) and b"HTTP/1.".startswith(
            content[offset : offset + 7]
        )

    def seems_to_answer_head(self, fields: HeaderFields) -> bool:
        """Check whether the next response seems to start right after these headers, not after the declared body."""
        length = _parse_content_length(fields)
        return self._response_begins(0) and not (
            length and self._response_begins(length)
        )


def _parse_requests(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for split_key, chunks in groupby(pieces, itemgetter(*range(len(SPLIT_KEYS)))):
        reader = MessageReader(
            (chunk[len(SPLIT_KEYS) :] for chunk in chunks), *split_key[-2:]
        )
        number = 0
        while head := reader.head(REQUEST_LINE_PATTERN):
            number, ((method, target), fields, timestamp) = number + 1, head
            host = (
                fields["host"][0].encode("latin-1").lower().decode("latin-1")
                if "host" in fields
                else None
            )
            yield *split_key, number, None, method, target, host, reader.body(
                fields, may_run_to_end=False
            ), timestamp
        yield *split_key, number, reader.outcome or ENDED, *[None] * 5


class ResponseSplitReader:
    """Iterates over the final (non-1xx) responses in one split of a response stream.

    The first split receives one row per HEAD or CONNECT request before its stream chunks. Later splits do not know
    their absolute response numbers, so they detect HEAD responses heuristically and report this in ``guessed_head``.
    """

    def __init__(self, rows: Iterable[tuple], start: int, stop: int | None) -> None:
        self._asked = {method: BitSet() for method in FRAMING_METHODS}
        self._has_heads = False
        self._reader = MessageReader(self._pieces(rows), start, stop)
        self._is_first = start == 1

    def _pieces(self, rows: Iterable[tuple]) -> Iterator[list]:
        for *chunk, has_heads, method, number in rows:
            if method:
                self._asked[method].add(number)
            else:
                self._has_heads = has_heads
                yield chunk[len(SPLIT_KEYS) :]

    def __iter__(self) -> Iterator[tuple]:
        reader = self._reader
        number = 0
        opens_tunnel = False
        while (
            not opens_tunnel
            and (head := reader.head(STATUS_LINE_PATTERN))
            and (status := int(head[0][0])) != 101
        ):
            if status < 200:
                continue
            number, (_, fields, timestamp) = number + 1, head
            opens_tunnel = number in self._asked["CONNECT"] and status < 300
            guessed_head = None
            is_empty = (
                status in (204, 304)
                or _parse_content_length(fields) == 0
                and "transfer-encoding" not in fields
            )
            if not self._is_first and not is_empty:
                guessed_head = self._has_heads and reader.seems_to_answer_head(fields)
            has_body = not (
                opens_tunnel
                or is_empty
                or guessed_head
                or number in self._asked["HEAD"]
            )
            yield number, None, status, (
                reader.body(fields, may_run_to_end=True) if has_body else 0
            ), timestamp, guessed_head
        yield number, reader.outcome or ENDED, *[None] * 4


def _parse_responses(rows: Iterable[tuple]) -> Iterator[tuple]:
    for split_key, split_rows in groupby(rows, itemgetter(*range(len(SPLIT_KEYS)))):
        yield from (
            (*split_key, *response)
            for response in ResponseSplitReader(split_rows, *split_key[-2:])
        )


def _build_split_parser(
    transform: Transform, message: str, *extra_cols: str
) -> SplitParser:
    schema = f"{STREAM_KEY_SCHEMA}, start long, stop long, message_number long, outcome string, {message}"
    order = asc_nulls_first("position")
    values = [*STREAM_CHUNK_COLUMNS, *extra_cols]
    return partial(
        map_sorted_rows,
        keys=SPLIT_KEYS,
        order=order,
        values=values,
        transform=transform,
        schema=schema,
    )


def _extract_responses(
    pieces: DataFrame, requests: DataFrame, leg_bytes: int | None
) -> DataFrame:
    """Return responses keyed by request stream. If a split mispredicted the framing, its stream is reparsed unsplit."""
    method = col("method")
    parser = _build_split_parser(
        _parse_responses, RESPONSE_SCHEMA, "has_heads", "method", "message_number"
    )
    request_streams = with_reply_file(
        requests.groupBy(*STREAM_KEYS).agg(
            bool_or(method == "HEAD").alias("has_heads")
        ),
        pieces,
    )
    framing_requests = requests.filter(method.isin(*FRAMING_METHODS)).select(
        *STREAM_KEYS, "method", "message_number"
    )
    rows = request_streams.join(
        reverse_stream_keys(pieces), [*ENDPOINT_COLUMNS, "reply_file"]
    ).unionByName(framing_requests, allowMissingColumns=True)
    if not leg_bytes:
        return walk_whole(rows, parser)
    responses = scratch_table(
        parse_in_splits(rows, parser, RESPONSE_START_PATTERN, leg_bytes)
    )
    needs_reparse = (col("guessed_head") != method.eqNullSafe("HEAD")) | (
        method == "CONNECT"
    ) & (col("status") < 300)
    to_reparse = responses.join(
        framing_requests, [*STREAM_KEYS, "message_number"], "left"
    ).filter(needs_reparse)
    to_reparse = scratch_table(to_reparse.select(*STREAM_KEYS).distinct())
    reparsed = walk_whole(rows.join(to_reparse, list(STREAM_KEYS), "left_semi"), parser)
    return responses.join(to_reparse, list(STREAM_KEYS), "left_anti").unionByName(
        reparsed
    )


def http_transactions(pieces: DataFrame, leg_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return each request from :func:`~hopscope.operators.reassembly.reassemble_streams` with its response, if any.

    A message is included once its headers are complete, and a stream is parsed up to its first gap or malformed part.
    The n-th final response is matched to the n-th request. Sizes count captured body bytes, and ``wait_ns`` is the time
    between the first bytes of the request and the response. Streams longer than ``leg_bytes`` are split across tasks,
    which does not affect the result.
    """
    prefix = decode(substring("content", 1, 64), "ISO-8859-1")
    request_streams = pieces.filter(
        (col("position") == 1)
        & prefix.rlike(rf"\A[\r\n]*+(?:{TOKEN_PATTERN}(?: |\z)|\z)")
    )
    request_chunks = pieces.join(request_streams, list(STREAM_KEYS), "left_semi")
    parser = _build_split_parser(_parse_requests, REQUEST_SCHEMA)
    needs_split = not pieces.filter(col("position") >= leg_bytes).isEmpty()
    parsed = (
        parse_in_splits(request_chunks, parser, REQUEST_START_PATTERN, leg_bytes)
        if needs_split
        else walk_whole(request_chunks, parser)
    )
    requests = scratch_table(parsed)
    return (
        requests.join(
            _extract_responses(pieces, requests, leg_bytes if needs_split else None),
            [*STREAM_KEYS, "message_number"],
            "left",
        )
        .withColumnRenamed("message_number", "request_number")
        .withColumn("wait_ns", try_subtract("answered_ns", "asked_ns"))
        .drop("asked_ns", "answered_ns", "guessed_head")
    )
