"""Split a corpus into fragments that can be searched for repeated strings shard by shard.

A window is any ``length`` consecutive bytes of a text, and its anchor is its lowest-hashing substring of a third of
that length (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, so the anchor serves as the
partition key. Adjacent windows usually share an anchor and are shuffled as one fragment, so the fragments total about
four times the size of the text rather than ``length`` times.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hopscope.llm.batches import lengths_to_offsets, concat_ranges
from hopscope.llm.bucket_refinement import GRAM_BYTES, Bytes, gram_offsets, grams
from hopscope.llm.documents import ROW_KEY

WINDOW_BATCH_SIZE = 2**16
TABLE_BYTES = 16 * 2**20
# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HALF_WORD_BITS = np.uint64(32)


def get_text_buffer_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[Bytes, np.ndarray]:
    """Return a view of the concatenated bytes of non-null texts, and the offsets that delimit them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> HALF_WORD_BITS) * HASH_MULTIPLIER


def hash_substrings(text: Bytes, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    codes, hashes = grams(text), HASH_MULTIPLIER
    for offset in gram_offsets(length):
        hashes = _mix_hashes(codes[offset:][starts] + hashes)
    return hashes


class FragmentPartitioner(NamedTuple):
    """Split texts into fragments and assign each to one of ``homes`` partitions.

    ``crowded`` lists the hashes of hot anchors, whose windows would cause partition skew. Each such window becomes
    its own fragment instead and is partitioned by the hash of the whole window. The partitioning hash also assigns a
    fragment to one of ``waves`` passes, and only the fragments of the current ``wave`` are generated.
    """

    length: int
    homes: int = 1
    crowded: np.ndarray = np.empty(0, np.uint64)
    waves: int = 1
    wave: int = 0

    @property
    def anchor_bytes(self) -> int:
        """The anchor length in bytes."""
        return max(GRAM_BYTES, self.length // 3)

    def fragments(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        """Yield size-bounded tables that cover each of this wave's windows in ``batch`` exactly once.

        Each row has a document key, the fragment ``text``, its ``anchor`` offset, its partition (``home``), and
        the offsets at which it occurs in that document (``starts``).
        """
        text, offsets = get_text_buffer_and_offsets(batch["text"])
        runs, contents, num_windows = [], [], len(text) - self.length + 1
        for start in range(0, num_windows, WINDOW_BATCH_SIZE):
            runs.append(
                self._runs(
                    text, offsets, start, min(WINDOW_BATCH_SIZE, num_windows - start)
                )
            )
            contents.append(
                self._contents(text[start:], runs[-1][1] - start, runs[-1][2])
            )
            is_full = sum(chunk.nbytes for chunk in contents) >= TABLE_BYTES
            if (
                is_full
                or start + WINDOW_BATCH_SIZE >= num_windows
                and any(map(len, contents))
            ):
                table = _group_runs_by_document(
                    batch,
                    offsets,
                    np.concatenate(runs, axis=1),
                    pa.chunked_array(contents),
                )
                runs, contents = [], []
                yield table

    def anchor_hashes(self, fragments: pa.Table) -> np.ndarray:
        """Return each fragment's anchor hash, as it would be listed in ``crowded``."""
        text, offsets = get_text_buffer_and_offsets(fragments["text"])
        return hash_substrings(
            text, offsets[:-1] + fragments["anchor"].to_numpy(), self.anchor_bytes
        )

    def may_share_a_window(self, fragments: pa.Table) -> np.ndarray:
        """Return a mask that is False for fragments that cannot share a window with any other fragment.

        On at least one side, a window extends past its anchor by half their difference in length or more. A fragment
        is therefore ruled out if no other has the same anchor with that many matching bytes before or after it.
        """
        text, offsets = get_text_buffer_and_offsets(fragments["text"])
        anchors = offsets[:-1] + fragments["anchor"].to_numpy()
        margin = (self.length - self.anchor_bytes + 1) // 2
        size = self.anchor_bytes + margin
        is_candidate = np.zeros(len(fragments), bool)
        for starts in (anchors - margin, anchors):
            rows = np.flatnonzero(
                (starts >= offsets[:-1]) & (starts + size <= offsets[1:])
            )
            hashes = hash_substrings(text, starts[rows], size)
            order = np.argsort(hashes)
            duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
            is_candidate[rows[order[duplicates]]] = is_candidate[
                rows[order[duplicates + 1]]
            ] = True
        return is_candidate

    def _anchors(self, text: Bytes, start: int, num_windows: int) -> np.ndarray:
        """Return the anchor positions of ``num_windows`` consecutive windows, taking the leftmost on hash ties."""
        num_candidates = self.length - self.anchor_bytes + 1
        span = 1
        hashes = hash_substrings(
            text,
            slice(start, start + num_windows + num_candidates - 1),
            self.anchor_bytes,
        )
        packed_keys = hashes >> HALF_WORD_BITS << HALF_WORD_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        while step := min(span, num_candidates - span):
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
            span = span + step
        return packed_keys.astype(np.uint32).astype(np.int64) + start

    def _runs(
        self, text: Bytes, offsets: np.ndarray, start: int, num_windows: int
    ) -> np.ndarray:
        """Return the row, start, window count, anchor and partition of each run of windows that share an anchor."""
        anchors = self._anchors(text, start, num_windows)
        run_bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        anchors = anchors[run_bounds[:-1]]
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        starts = np.maximum(run_bounds[:-1] + start, offsets[rows])
        counts = np.maximum(
            np.minimum(run_bounds[1:] + start, offsets[rows + 1] - self.length + 1)
            - starts,
            0,
        )
        hashes = hash_substrings(text, anchors, self.anchor_bytes)
        is_hot = np.searchsorted(self.crowded, hashes, side="right") > np.searchsorted(
            self.crowded, hashes
        )
        repeats = np.where(is_hot, counts, counts > 0)
        starts = concat_ranges(starts, repeats)
        run_ids = np.repeat(np.arange(len(repeats)), repeats)
        hashes = hashes[run_ids]
        is_split = is_hot[run_ids]
        hashes[is_split] = hash_substrings(text, starts[is_split], self.length)
        waves, partitions = np.divmod(
            _mix_hashes(_mix_hashes(hashes)) % np.uint64(self.waves * self.homes),
            self.homes,
        )
        runs = np.stack(
            [
                rows[run_ids],
                starts,
                np.where(is_split, 1, counts[run_ids]),
                anchors[run_ids],
                partitions.astype(np.int64),
            ]
        )
        return runs.compress(waves == self.wave, axis=1)

    def _contents(
        self, text: Bytes, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Extract the bytes of runs that start within the first window batch of ``text``."""
        sizes = counts + self.length - 1
        max_size = 2 * self.length - self.anchor_bytes
        padded_text = np.pad(
            np.frombuffer(text[: WINDOW_BATCH_SIZE + max_size], np.uint8), (0, max_size)
        )
        content = sliding_window_view(padded_text, max_size)[starts][
            np.arange(max_size) < sizes[:, None]
        ]
        buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _group_runs_by_document(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    runs: np.ndarray,
    contents: pa.ChunkedArray,
) -> pa.Table:
    """Group runs with identical bytes in the same document into one row."""
    (rows, starts, _, anchors, partitions), encoded = runs, contents.dictionary_encode()
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    group_keys = rows * len(codes) + codes
    order = np.argsort(group_keys, kind="stable")
    group_bounds = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-1))
    first_runs = order[group_bounds[:-1]]
    relative_starts = (starts - offsets[rows])[order].astype(np.int32)
    return pa.table(
        {name: batch[name].take(rows[first_runs]) for name in ROW_KEY}
        | {
            "text": encoded.chunks[-1].dictionary.take(codes[first_runs]),
            "anchor": (anchors - starts)[first_runs].astype(np.int32),
            "home": partitions[first_runs],
            "starts": pa.ListArray.from_arrays(group_bounds, relative_starts),
        }
    )
