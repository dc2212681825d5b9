"""Pre-split words at boundaries where the tokenizer is guaranteed to split them.

``word``, ``word,`` and ``(word)`` then share a piece, and all numbers reduce to ten digits, so pieces cause far fewer
cache misses than words. Splits are made only between two ASCII characters, to be independent of the Unicode version.
"""

import json
import string

import numpy as np
import pyarrow as pa

from hopscope.llm.batches import WordBatch, lengths_to_offsets

NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


def build_split_table(definition: str) -> np.ndarray | None:
    """Build a lookup table of the adjacent byte pairs that the tokenizer always splits, or return None if unknown.

    Supports tokenizers that use ``NORMALIZER`` and ``PRE_TOKENIZER``, with any vocabulary. These also pass a piece
    made only of ASCII letters to the model lowercased and unsplit.
    """
    config = json.loads(definition)
    added_tokens = config.get("added_tokens", [])
    if (config.get("normalizer"), config.get("pre_tokenizer")) != (
        NORMALIZER,
        PRE_TOKENIZER,
    ):
        return None
    if any(
        token["normalized"] or token["single_word"] or token["content"].isalpha()
        for token in added_tokens
    ):
        return None
    letters, digits, punctuation = (
        list(chars.encode())
        for chars in (string.ascii_letters, string.digits, string.punctuation)
    )
    split_table = np.zeros((256, 256), bool)
    for left, right in (
        (letters, digits + punctuation),
        (punctuation, letters + digits),
        (digits, letters + digits + punctuation),
    ):
        split_table[np.ix_(left, right)] = True
    # An apostrophe may start a contraction, and added tokens only match if they are not split.
    split_table[ord("'"), letters] = False
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = False
    return split_table


def cut_words(words: WordBatch, split_table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split ``words`` and return ``(pieces, offsets)``, where text ``i`` has ``pieces[offsets[i]:offsets[i + 1]]``."""
    word_starts = lengths_to_offsets(words.ends - words.starts)
    data_buffer = words.values.buffers()[2]
    word_bytes = np.frombuffer(data_buffer, np.uint8, word_starts[-1])
    is_start = np.zeros(len(word_bytes) + 1, bool)
    is_start[1:-1] = split_table.ravel()[
        word_bytes[:-1].astype(np.uint16) << 8 | word_bytes[1:]
    ]
    is_start[word_starts] = True
    starts = np.flatnonzero(is_start)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), data_buffer]
    )
    return pieces, np.searchsorted(starts, word_starts[words.borders])
