"""Parse TLS handshakes from the start of reassembled streams on any port.

The first message in each direction is plaintext. It almost always fits in the stream's first chunk, which is parsed
within its partition, so the encrypted bulk of a connection is never shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring

from hopscope.operators.reassembly import (
    STREAM_KEYS,
    STREAM_KEY_SCHEMA,
    reverse_stream_keys,
    with_reply_file,
)
from hopscope.plans.lineage import scratch_table
from hopscope.plans.streamed import map_partition_rows, map_sorted_rows
from hopscope.schemas import ENDPOINT_COLUMNS

# Record, message, extension and name type codes from RFC 8446, 6066 and 7301.
ALERT, HANDSHAKE = 21, 22
CLIENT_HELLO, SERVER_HELLO = 1, 2
SERVER_NAME = 0
APPLICATION_PROTOCOLS = 16
SUPPORTED_VERSIONS = 43
SNI_HOST_NAME_TYPE = 0
RANDOM_BYTES = 32
HELLO_SCHEMA = (
    f"{STREAM_KEY_SCHEMA}, kind string, server_name string, offered_protocols string, tls_version int, cipher_suite int,"
    " alert_code int, wanted_position long"
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HelloResult(NamedTuple):
    """The result of parsing a stream's first TLS message.

    ``kind`` is ``offered`` for a client, ``accepted`` or ``refused`` for a server, or None. If the input ended before
    the message was complete, ``wanted_position`` is the position of the next byte needed.
    """

    kind: str | None = None
    server_name: str | None = None
    offered_protocols: str | None = None
    tls_version: int | None = None
    cipher_suite: int | None = None
    alert_code: int | None = None
    wanted_position: int | None = None


class _MalformedMessageError(Exception):
    """Raised when a message's length fields are inconsistent with its content."""


class FieldReader:
    """Sequential reader for integers and length-prefixed vectors in a byte string."""

    def __init__(self, content: bytes) -> None:
        self._content, self._at = content, 0

    def __bool__(self) -> bool:
        return self._at < len(self._content)

    def take(self, size: int, is_last: bool = False) -> bytes:
        """Read the next ``size`` bytes. If ``is_last`` is set, trailing bytes are an error."""
        self._at += size
        if self._at > len(self._content) or is_last and self:
            raise _MalformedMessageError
        return self._content[self._at - size : self._at]

    def number(self, size: int, is_last: bool = False) -> int:
        """Read a big-endian unsigned integer of ``size`` bytes."""
        return int.from_bytes(self.take(size, is_last))

    def vector(self, length_size: int, is_last: bool = False) -> bytes:
        """Read a vector with a length prefix of ``length_size`` bytes."""
        return self.take(self.number(length_size), is_last)


def _entries(
    fields: FieldReader, type_size: int, length_size: int
) -> list[tuple[int, bytes]]:
    """Parse the rest of ``fields`` as a type-length-value list and return its (type, value) pairs."""
    list_reader = FieldReader(fields.vector(2, is_last=True))
    entries = []
    while list_reader:
        entries.append((list_reader.number(type_size), list_reader.vector(length_size)))
    return entries


def _parse_extensions(fields: FieldReader) -> dict[int, FieldReader]:
    """Return a reader for the first extension of each type. Extensions are optional in a hello message."""
    return {
        ext_type: FieldReader(content)
        for ext_type, content in reversed(_entries(fields, 2, 2) if fields else [])
    }


def _parse_client_hello(fields: FieldReader) -> HelloResult:
    fields.take(2 + RANDOM_BYTES)
    _session, _suites, _compressions = (
        fields.vector(length_size) for length_size in (1, 2, 1)
    )
    extensions = _parse_extensions(fields)
    server_name = None
    protocols = None
    if SERVER_NAME in extensions:
        hosts = (
            name
            for name_type, name in _entries(extensions[SERVER_NAME], 1, 2)
            if name_type == SNI_HOST_NAME_TYPE
        )
        server_name = next((name.lower().decode("latin-1") for name in hosts), None)
    if APPLICATION_PROTOCOLS in extensions:
        protocols = b",".join(
            name for _, name in _entries(extensions[APPLICATION_PROTOCOLS], 0, 1)
        ).decode("latin-1")
    return HelloResult("offered", server_name, protocols)


def _parse_server_hello(fields: FieldReader) -> HelloResult:
    version = fields.number(2)
    _random = fields.take(RANDOM_BYTES)
    _session = fields.vector(1)
    cipher_suite = fields.number(2)
    _compression = fields.take(1)
    extensions = _parse_extensions(fields)
    if SUPPORTED_VERSIONS in extensions:
        version = extensions[SUPPORTED_VERSIONS].number(2, is_last=True)
    return HelloResult("accepted", tls_version=version, cipher_suite=cipher_suite)


def _parse_hello(message_type: int, body: bytes) -> HelloResult:
    parser = {CLIENT_HELLO: _parse_client_hello, SERVER_HELLO: _parse_server_hello}.get(
        message_type
    )
    try:
        return parser(FieldReader(body)) if parser else HelloResult()
    except _MalformedMessageError:
        return HelloResult()


def read_stream_hello(pieces: Iterable[tuple[int, bytes]]) -> HelloResult:
    """Read complete TLS records from (position, content) chunks, stopping at a gap or after the first message."""
    buffer = bytearray()
    message = bytearray()
    next_position = 1
    is_first_record = True
    for position, content in pieces:
        if position != next_position:
            break
        buffer += content
        next_position += len(content)
        while len(buffer) >= (record_end := 5 + int.from_bytes(buffer[3:5])):
            if buffer[0] != HANDSHAKE:
                is_alert = is_first_record and buffer[0] == ALERT and record_end == 7
                return (
                    HelloResult("refused", alert_code=buffer[6])
                    if is_alert
                    else HelloResult()
                )
            message += buffer[5:record_end]
            if len(message) >= (message_size := 4 + int.from_bytes(message[1:4])):
                return _parse_hello(message[0], bytes(message[4:message_size]))
            del buffer[:record_end]
            is_first_record = False
    return HelloResult(wanted_position=next_position)


def _iter_stream_hellos(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for stream_key, stream_chunks in groupby(
        pieces, itemgetter(*range(len(STREAM_KEYS)))
    ):
        yield *stream_key, *read_stream_hello(
            chunk[len(STREAM_KEYS) :] for chunk in stream_chunks
        )


def _extract_hellos(pieces: DataFrame) -> DataFrame:
    """Parse the first message of each candidate TLS stream. Only messages spanning chunks need a second pass."""
    is_tls_candidate = substring("content", 1, 1).isin(
        bytes([ALERT]), bytes([HANDSHAKE])
    )
    first_chunks = pieces.filter((col("position") == 1) & is_tls_candidate).select(
        *STREAM_KEYS, "position", "content"
    )
    hellos = scratch_table(
        map_partition_rows(first_chunks, _iter_stream_hellos, HELLO_SCHEMA)
    )
    next_chunk_keys = hellos.select(
        *STREAM_KEYS, col("wanted_position").alias("position")
    )
    incomplete_hellos = next_chunk_keys.join(
        pieces, next_chunk_keys.columns, "left_semi"
    )
    if incomplete_hellos.isEmpty():
        return hellos
    chunks_to_reparse = pieces.join(incomplete_hellos, list(STREAM_KEYS), "left_semi")
    return hellos.union(
        map_sorted_rows(
            chunks_to_reparse,
            STREAM_KEYS,
            "position",
            ["position", "content"],
            _iter_stream_hellos,
            HELLO_SCHEMA,
        )
    )


def tls_handshakes(pieces: DataFrame) -> DataFrame:
    """Return one row per stream that starts with a valid ClientHello.

    ``pieces`` is the output of :func:`~hopscope.operators.reassembly.reassemble_streams`. ``server_name`` is the first
    SNI host name in lowercase, and ``offered_protocols`` is the comma-separated ALPN list. ``outcome`` is ``accepted``
    if the reply starts with a ServerHello, which provides ``tls_version`` and ``cipher_suite``; ``refused`` if it
    starts with an alert, which provides ``alert_code``; and ``unanswered`` otherwise.
    """
    hellos = _extract_hellos(pieces)
    kind = col("kind")
    client_columns = ["server_name", "offered_protocols"]
    server_columns = ["tls_version", "cipher_suite", "alert_code"]
    client_hellos = with_reply_file(
        hellos.filter(kind == "offered").select(*STREAM_KEYS, *client_columns), pieces
    )
    server_replies = reverse_stream_keys(
        hellos.filter(kind != "offered").select(*STREAM_KEYS, "kind", *server_columns)
    )
    outcome = coalesce(kind, lit("unanswered")).alias("outcome")
    return client_hellos.join(
        server_replies, [*ENDPOINT_COLUMNS, "reply_file"], "left"
    ).select(*STREAM_KEYS, *client_columns, outcome, *server_columns)
