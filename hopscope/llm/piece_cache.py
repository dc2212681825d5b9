"""A bounded cache of token ids by word, so that each word is tokenized about once per worker."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyarrow import compute

CACHE_BYTES = 48 * 2**20
ID_LIST_TYPE = pa.list_(pa.int32())


class PieceCache:
    """Caching encoder for pre-tokenized texts. A piece's token ids must not depend on the surrounding pieces."""

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._encode_new = encode_fn
        self._capacity = capacity
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where text ``i`` consists of ``pieces[offsets[i]:offsets[i + 1]]``."""
        dict_encoded = pieces.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        query_indices = (
            compute.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = unique_pieces.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
                len(misses)
            )
            new_ids = self._encode_new(misses.to_pylist())
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, misses]
            ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            self._pieces, self._ids = unique_pieces, ids
        return ids
