import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod

from hopscope.llm import queries
from hopscope.llm.lm_scoring import score_documents
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support.tables import read_stored_rows


def split_words(text):
    return (text or "").encode().lower().split()


class ReferenceContextTree:
    """Bit-level context-tree weighting (CTW), updated sequentially as in a compressor."""

    def __init__(self, texts, depth):
        self.depth, self.counts = depth, Counter()
        self.estimated, self.weighted, self.children = (
            defaultdict(float) for _ in range(3)
        )
        for path, bit in (
            decision for text in texts for decision in self.decisions(text)
        ):
            for node, *values in list(self.updates(path, bit)):
                self.estimated[node], self.children[node], self.weighted[node] = values
                self.counts[node, bit] += 1

    def decisions(self, text):
        stream = b"\xff" * self.depth + b" ".join(split_words(text)) + b"\xff"
        for offset in range(self.depth, len(stream)):
            bits = f"{stream[offset]:08b}"
            for bit_index, bit in enumerate(bits):
                yield [
                    (stream[offset - size : offset], bits[:bit_index])
                    for size in range(self.depth, -1, -1)
                ], bit

    def updates(self, path, bit):
        delta = 0
        for node in path:
            total = self.counts[node, "0"] + self.counts[node, "1"]
            estimated = self.estimated[node] + math.log(
                (self.counts[node, bit] + 0.5) / (total + 1)
            )
            children = self.children[node] + delta
            weighted = (
                estimated
                if node is path[0]
                else np.logaddexp(estimated, children) - math.log(2)
            )
            delta = weighted - self.weighted[node]
            yield node, estimated, children, weighted

    def score(self, text):
        """Sum each bit's change to its root's weighted log10 probability, without updating the tree."""
        roots = (
            list(self.updates(path, bit))[-1] for path, bit in self.decisions(text)
        )
        deltas = (weighted - self.weighted[root] for root, *_, weighted in roots)
        return sum(deltas) / math.log(10)


def reference_baseline(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), "end"]
    )
    total = counts.total()

    def score_baseline(text):
        token_counts = [counts[token] for token in [*split_words(text), "end"]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(score),
        )

    return score_baseline


def get_baseline_fields(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score


@pytest.mark.parametrize(
    "depth, block_bytes, lane_bytes", [(2, 2**20, 2**20), (5, 900, 2_000)]
)
def test_scores_match_reference_context_tree(
    spark, monkeypatch, depth, block_bytes, lane_bytes
):
    monkeypatch.setattr("hopscope.llm.lm_scoring.PARCEL_BYTES_PER_LANE", lane_bytes)
    rows = [
        *make_edge_case_rows(long_words=200),
        *((seed, generate_prose(seed, 40)) for seed in range(8)),
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 != 2
    ]
    tree = ReferenceContextTree(training_texts, depth)
    baseline = reference_baseline(training_texts)
    scored = score_documents(
        documents(spark, rows), pmod("doc_id", lit(4)) != 2, depth, block_bytes
    ).collect()
    actual = [(row.doc_id, row.score, *get_baseline_fields(row)) for row in scored]
    for doc_id, text in rows:
        actual.remove(
            (doc_id, pytest.approx(tree.score(text), rel=1e-6), *baseline(text))
        )
    assert not actual


def test_untrained_model_scores_eight_bits_per_byte(spark):
    text = generate_prose(1, 400_000)
    [row] = score_documents(documents(spark, [(1, text)]), lit(False)).collect()
    assert (row.n_bytes, row.bits_per_byte) == (
        len(text.encode()) + 1,
        pytest.approx(8),
    )
    assert get_baseline_fields(row) == (400_001, 0, 0, 0)


def test_empty_input(spark):
    assert score_documents(documents(spark, []), lit(True)).isEmpty()


def test_query_matches_reference_baseline_and_compresses_held_out_text(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    baseline = reference_baseline(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    expected = {
        doc_id: (doc_id in held_out, *baseline(text)) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.held_out, *get_baseline_fields(row)) for row in rows
    } == expected
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6
