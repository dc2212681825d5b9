import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm.batches import ROW_OVERHEAD_BYTES, chunks, split_words
from hopscope.llm.piece_cache import ID_LIST_TYPE, PieceCache


@settings(deadline=None)
@given(st.lists(st.lists(st.none() | st.binary(max_size=90))), st.integers(1, 300))
def test_chunks_preserve_rows_and_exceed_limit_by_at_most_one_row(batches, limit):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.binary())}) for texts in batches
    ]
    chunked_texts = [
        chunk["text"].to_pylist() for chunk in chunks(record_batches, limit)
    ]
    assert sum(chunked_texts, []) == sum(batches, [])
    assert all(
        texts
        and sum(len(text or b"") + ROW_OVERHEAD_BYTES for text in texts[:-1]) < limit
        for texts in chunked_texts
    )


@settings(deadline=None)
@given(st.lists(st.text("aZé \t\n\x1c").map(str.encode)))
def test_split_words_returns_lowercase_words_and_offsets(texts):
    words = split_words(texts)
    for index, text in enumerate(texts):
        word_slice = slice(*words.borders[index : index + 2])
        text_offset = words.origins[index]
        assert words.values[word_slice].to_pylist() == text.lower().split()
        spans = zip(
            words.starts[word_slice] - text_offset, words.ends[word_slice] - text_offset
        )
        assert [text[start:end] for start, end in spans] == text.split()


def test_full_cache_evicts_all_but_last_chunk():
    cache_misses = []

    def encode_uncached(pieces):
        cache_misses.append(pieces)
        return pa.array(map(list, pieces), ID_LIST_TYPE)

    cache = PieceCache(encode_uncached, capacity=1)
    for pieces in ([b"a", b"bc", b"a"], [b"bc", b"d"], [b"a", b"d"]):
        ids = cache.encode(
            pa.array(pieces, pa.large_binary()), np.array([0, 0, len(pieces)])
        )
        assert ids.to_pylist() == [[], list(b"".join(pieces))]
    assert cache_misses == [[b"a", b"bc"], [b"d"], [b"a"]]
