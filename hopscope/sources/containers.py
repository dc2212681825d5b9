"""Extract frames from pcap and pcapng files.

Each record's offset depends on the previous record's length, which a column expression cannot handle. This is
therefore the only decoding step done in Python. It only splits a file into frames; Spark parses their bytes.
"""

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

NS_PER_SECOND = 10**9
# Maps each classic pcap magic number to its byte order and nanoseconds per timestamp tick.
PCAP_FORMATS_BY_MAGIC = {
    bytes.fromhex("a1b2c3d4"): (">", 1000),
    bytes.fromhex("d4c3b2a1"): ("<", 1000),
    bytes.fromhex("a1b23c4d"): (">", 1),
    bytes.fromhex("4d3cb2a1"): ("<", 1),
}
PCAPNG_MAGIC = bytes.fromhex("0a0d0d0a")
BYTE_ORDER_MARKS = {bytes.fromhex("1a2b3c4d"): ">", bytes.fromhex("4d3c2b1a"): "<"}
SECTION_BLOCK = 0x0A0D0D0A
INTERFACE_BLOCK = 1
PACKET_BLOCK = 6
MIN_BLOCK_BYTES = {SECTION_BLOCK: 28, INTERFACE_BLOCK: 20, PACKET_BLOCK: 32}
END_OF_OPTIONS = 0
NAME_OPTION = 2
RESOLUTION_OPTION = 9
OFFSET_OPTION = 14
# Heuristic thresholds, used only to guess record boundaries and never to reject a frame.
MAX_PLAUSIBLE_FRAME_BYTES = 2**18
MAX_PLAUSIBLE_GAP_SECONDS = 2**25
MIN_CONSECUTIVE_RECORDS = 3

# Epoch nanoseconds (None on 64-bit overflow), link type, original length, captured bytes and interface name.
Frame = tuple[int | None, int, int, bytes, str | None]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _CorruptCaptureError(Exception):
    """The file is corrupt or truncated and cannot be read any further."""


class RecordPosition(NamedTuple):
    """A record's start offset and the byte order in effect at that offset."""

    offset: int
    order: str


class SplitScan(NamedTuple):
    """Summary of the records that start in a split, valid only if ``entry`` was guessed correctly.

    ``entry`` and ``exit`` are the first records at or after the split's start and end, or None if EOF or corruption
    comes first. The other fields do not depend on earlier splits: ``opens_section`` is whether the split starts a
    section, ``declared`` holds the interfaces it has declared since, and ``borrowed`` is the number of interfaces
    that its frames require from earlier splits.
    """

    entry: RecordPosition | None = None
    exit: RecordPosition | None = None
    frame_count: int = 0
    opens_section: bool = False
    declared: Sequence[bytes] = ()
    borrowed: int = 0


def get_frame_stats(frames: Iterable[Frame]) -> tuple[int, int | None, int | None]:
    """Return the frame count and the minimum and maximum timestamps."""
    count, min_ns, max_ns = 0, None, None
    for count, (epoch_ns, *_) in enumerate(frames, start=1):
        if min_ns is None:
            min_ns = max_ns = epoch_ns
        elif epoch_ns is not None:
            min_ns = min(min_ns, epoch_ns)
            max_ns = max(max_ns, epoch_ns)
    return count, min_ns, max_ns


class CaptureFile:
    """Lazily read complete frames from a seekable stream of ``size`` bytes, stopping at the first corrupt record.

    ``container`` is detected from the magic number. ``state`` starts as ``empty``, ``foreign`` (unrecognized format)
    or ``ok``, and becomes ``damaged`` when a read encounters corruption.
    """

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self.size = size
        self._magic = stream.read(4)
        self.container = (
            "pcap"
            if self._magic in PCAP_FORMATS_BY_MAGIC
            else "pcapng" if self._magic == PCAPNG_MAGIC else None
        )
        self.state = "ok" if self.container else "foreign" if size else "empty"
        self._position = 0
        self._record_start = 0
        self._order = ""

    def __iter__(self) -> Iterator[Frame]:
        return self.frames_from(RecordPosition(0, ""))

    def frames_from(
        self, position: RecordPosition, interface_blocks: Sequence[bytes] = ()
    ) -> Iterator[Frame]:
        """Iterate over frames from ``position``, given the ``interface_blocks`` declared earlier in its section."""
        if self.container == "pcap":
            return self._until_damage(self._records(position))
        return self._until_damage(
            self._packets(
                self._blocks(position), [*map(_parse_interface_block, interface_blocks)]
            )
        )

    def piece(self, start: int, end: int) -> SplitScan:
        """Scan the split from ``start`` to ``end`` without reading all the preceding bytes."""
        if (candidate := self._likely_record(start)) is None:
            return SplitScan()
        entry = None
        exit_ = None
        count = 0
        opens_section = False
        declared = []
        inherited_count = 0
        records = (
            ((PACKET_BLOCK, b"") for _ in self._records(candidate))
            if self.container == "pcap"
            else None
        )
        for block_type, block in self._until_damage(records or self._blocks(candidate)):
            if self._record_start < start:
                continue
            entry = entry or RecordPosition(self._record_start, self._order)
            if self._record_start >= end:
                exit_ = RecordPosition(self._record_start, self._order)
                break
            if block_type == SECTION_BLOCK:
                opens_section, declared = True, []
            elif block_type == INTERFACE_BLOCK:
                declared.append(block)
            elif block_type == PACKET_BLOCK:
                missing_count = (
                    struct.unpack_from(self._order + "I", block, 8)[0]
                    + 1
                    - len(declared)
                    if block
                    else 0
                )
                if missing_count > 0 and opens_section:
                    self.state = "damaged"
                    break
                count = count + 1
                inherited_count = max(inherited_count, missing_count)
        return SplitScan(entry, exit_, count, opens_section, declared, inherited_count)

    def _likely_record(self, offset: int) -> RecordPosition | None:
        """Guess a record boundary shortly before ``offset`` by finding several consecutive plausible records."""
        if offset <= MAX_PLAUSIBLE_FRAME_BYTES or not self.container:
            return RecordPosition(0, "")
        probe_length = (
            _probe_record_length if self.container == "pcap" else _probe_block_length
        )
        self._stream.seek(0)
        head = self._stream.read(28)
        window_start = self._stream.seek(offset - MAX_PLAUSIBLE_FRAME_BYTES)
        window = self._stream.read(
            (MIN_CONSECUTIVE_RECORDS + 1) * MAX_PLAUSIBLE_FRAME_BYTES
        )
        for candidate in range(MAX_PLAUSIBLE_FRAME_BYTES):
            at, matches = candidate, 0
            while (
                matches < MIN_CONSECUTIVE_RECORDS
                and at + 16 <= len(window)
                and (length := probe_length(head, window, at))
            ):
                at, matches = at + length, matches + 1
            if matches == MIN_CONSECUTIVE_RECORDS:
                return RecordPosition(
                    window_start + candidate,
                    _detect_block_byte_order(window, candidate),
                )
        return None

    def _until_damage(self, items: Iterator) -> Iterator:
        try:
            yield from items if self.container else ()
        except _CorruptCaptureError:
            self.state = "damaged"

    def _take(self, num_bytes: int) -> bytes:
        self._position += num_bytes
        if (
            self._position > self.size
            or len(data := self._stream.read(num_bytes)) < num_bytes
        ):
            raise _CorruptCaptureError
        return data

    def _headers(self, size: int) -> Iterator[bytes]:
        """Yield the first ``size`` bytes of each record until the file ends on a record boundary."""
        while self._position < self.size:
            self._record_start = self._position
            yield self._take(size)

    def _records(self, position: RecordPosition) -> Iterator[Frame]:
        self._position, (self._order, tick_ns) = (
            self._stream.seek(0),
            PCAP_FORMATS_BY_MAGIC[self._magic],
        )
        link_type = struct.unpack(self._order + "20xI", self._take(24))[0] & 0xFFFF
        if position.offset:
            self._position = self._stream.seek(position.offset)
        for seconds, ticks, captured_len, original_len in map(
            struct.Struct(self._order + "4I").unpack, self._headers(16)
        ):
            yield seconds * NS_PER_SECOND + ticks * tick_ns, link_type, original_len, self._take(
                captured_len
            ), None

    def _blocks(self, position: RecordPosition) -> Iterator[tuple[int, bytes]]:
        """Yield the type and bytes of each pcapng block after validating its length fields."""
        self._position, self._order = self._stream.seek(position.offset), position.order
        for header in self._headers(12):
            if header.startswith(PCAPNG_MAGIC):
                if header[8:] not in BYTE_ORDER_MARKS:
                    raise _CorruptCaptureError
                self._order = BYTE_ORDER_MARKS[header[8:]]
            block_type, length = struct.unpack_from(self._order + "2I", header)
            if (
                max_payload_len := length - MIN_BLOCK_BYTES.get(block_type, 12)
            ) < 0 or length % 4:
                raise _CorruptCaptureError
            block = header + self._take(length - 12)
            overflows_block = (
                block_type == PACKET_BLOCK
                and struct.unpack_from(self._order + "I", block, 20)[0]
                > max_payload_len
            )
            if overflows_block or block[-4:] != header[4:8]:
                raise _CorruptCaptureError
            yield block_type, block

    def _packets(
        self, blocks: Iterator[tuple[int, bytes]], interfaces: list[tuple]
    ) -> Iterator[Frame]:
        for block_type, block in blocks:
            if block_type == PACKET_BLOCK:
                interface_id, ts_high, ts_low, captured_len, original_len = (
                    struct.unpack_from(self._order + "5I", block, 8)
                )
                if interface_id >= len(interfaces):
                    raise _CorruptCaptureError
                link_type, ticks_per_second, offset_ns, name = interfaces[interface_id]
                epoch_ns = (
                    ts_high << 32 | ts_low
                ) * NS_PER_SECOND // ticks_per_second + offset_ns
                yield (
                    epoch_ns if abs(epoch_ns) < 2**63 else None
                ), link_type, original_len, block[28 : 28 + captured_len], name
            elif block_type == INTERFACE_BLOCK:
                interfaces.append(_parse_interface_block(block))
            elif block_type == SECTION_BLOCK:
                interfaces = []


def _detect_block_byte_order(content: bytes, at: int = 0) -> str:
    """Infer the byte order of a packet or interface block, relying on its type code fitting in one byte."""
    return "<" if content[at] else ">"


def _probe_record_length(head: bytes, window: bytes, at: int) -> int | None:
    """Return the length of the pcap record at offset ``at``, or None if implausible. ``head`` is the file's start."""
    byte_order, tick_ns = PCAP_FORMATS_BY_MAGIC[head[:4]]
    seconds, ticks, captured_len, original_len = struct.unpack_from(
        byte_order + "4I", window, at
    )
    is_time_in_range = (
        abs(seconds - struct.unpack_from(byte_order + "I", head, 24)[0])
        < MAX_PLAUSIBLE_GAP_SECONDS
    )
    is_plausible = (
        is_time_in_range
        and ticks * tick_ns < NS_PER_SECOND
        and 0 < captured_len <= original_len <= MAX_PLAUSIBLE_FRAME_BYTES
    )
    return 16 + captured_len if is_plausible else None


def _probe_block_length(_head: bytes, window: bytes, at: int) -> int | None:
    """Return the length of a plausible packet block at offset ``at`` whose trailing length matches, or None."""
    block_type, length = struct.unpack_from(
        _detect_block_byte_order(window, at) + "2I", window, at
    )
    is_plausible = (
        block_type == PACKET_BLOCK
        and window[at + length - 4 : at + length] == window[at + 4 : at + 8]
    )
    return length if is_plausible and length >= MIN_BLOCK_BYTES[block_type] else None


def _parse_interface_block(block: bytes) -> tuple[int, int, int, str | None]:
    """Parse an interface description block into link type, ticks per second, clock offset in nanoseconds and name."""
    body = block[8:-4]
    byte_order = _detect_block_byte_order(block)
    ticks_per_second = 10**6
    offset_seconds = 0
    name = None
    at = 8
    while at + 4 <= len(body):
        code, length = struct.unpack_from(byte_order + "2H", body, at)
        value = body[at + 4 : at + 4 + length]
        if code == END_OF_OPTIONS:
            break
        if code == RESOLUTION_OPTION and len(value) == 1:
            ticks_per_second = (2 if value[0] & 0x80 else 10) ** (value[0] & 0x7F)
        elif code == OFFSET_OPTION and len(value) == 8:
            (offset_seconds,) = struct.unpack(byte_order + "q", value)
        elif code == NAME_OPTION:
            name = value.decode(errors="replace")
        at += 4 + length + -length % 4
    return (
        struct.unpack_from(byte_order + "H", body)[0],
        ticks_per_second,
        offset_seconds * NS_PER_SECOND,
        name,
    )
