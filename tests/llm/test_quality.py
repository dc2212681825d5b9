import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hopscope.llm import kneser_ney, queries
from hopscope.llm.quality import classify_quality, drop_low_quality
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    has_same_rows,
    table,
)
from tests.support.tables import read_stored_rows

OTHER_SYLLABLES = ("ab", "ec", "id", "of", "ug", "yx", "ah", "ek", "il", "om", "up")


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, stutters_unknown=False):
        self.stutters_unknown = stutters_unknown
        self.sums = {}
        word_counts = Counter(word for text in texts for word in self.words(text))
        self.order = order
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown_words = len(word_counts) - len(self.known) + 1
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = self.estimated(Counter(counts.values()))
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == ("<s>",) else 1
            counts = lower_order_counts

    @staticmethod
    def estimated(count_of_counts):
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    @staticmethod
    def words(text):
        return (text or "").encode().lower().split()

    def grams(self, text):
        words = self.words(text)
        repeat_mask = [
            self.stutters_unknown and words[max(i - 2, 0) : i] == [word] * 2
            for i, word in enumerate(words)
        ]
        tokens = [
            word if word in self.known and not is_repeat else "<unk>"
            for word, is_repeat in zip(words, repeat_mask)
        ]
        padded = ["<s>"] * (self.order - 1) + tokens + ["</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 3)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        if ngram[:-1] not in self.sums:
            counts = next_word_counts.values()
            self.sums[ngram[:-1]] = sum(
                discounts[min(count, 3)] for count in counts
            ), sum(counts)
        ngram_count, (discount_mass, total) = (
            next_word_counts.get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def log_perplexity(self, text):
        probs = [
            self.probability(ngram) / self.unknown_words ** (ngram[-1] == "<unk>")
            for ngram in self.grams(text)
        ]
        return -sum(map(math.log10, probs)) / len(probs)


def ids(spark, values):
    return table(spark, "doc_id long", [(value,) for value in values])


PROSE_TEXTS = [*(generate_prose(seed, 100) for seed in range(40)), None, "ha ha ha ha"]
LARGE_VOCAB_TEXTS = [
    " ".join(f"w{n % 70_000}" for n in range(start, start + 1_500))
    for start in range(0, 150_000, 1_500)
]


@pytest.mark.parametrize(
    "order, stutters_unknown, training, tokens_per_shard, text_bytes",
    [
        (3, False, PROSE_TEXTS, 700, 2**28),
        (3, True, PROSE_TEXTS, 700, 2**28),
        (4, True, ["kakaka kakaka lo", "kakaka"], 1, 0),
        (5, False, [*LARGE_VOCAB_TEXTS, *PROSE_TEXTS], 50_000, 0),
    ],
    ids=["lanes", "stutters", "empty shards", "wide keys"],
)
def test_sharded_scores_match_reference_model(
    spark, order, stutters_unknown, training, tokens_per_shard, text_bytes
):
    rows = [
        *make_edge_case_rows(long_words=500),
        (1, training[0]),
        (2, "ha ha ha kakaka kakaka kakaka kakaka"),
    ]
    model = kneser_ney.train(
        documents(spark, enumerate(training)), order, stutters_unknown, tokens_per_shard
    )
    reference = ReferenceKneserNeyModel(training, order, stutters_unknown)
    assert len(model.coding.vocabulary) == len(reference.known)
    scores = kneser_ney.compute_log_perplexities(
        documents(spark, rows), model, text_bytes
    )
    actual = sorted((repr(row.doc_id), row.log_perplexity) for row in scores.collect())
    expected = sorted(
        (repr(doc_id), reference.log_perplexity(text)) for doc_id, text in set(rows)
    )
    assert actual == [
        (doc_id, pytest.approx(value, abs=1e-6)) for doc_id, value in expected
    ]
    assert model.unigrams.sum() == pytest.approx(1)
    context = reference.grams(training[0])[2][:-1]
    vocabulary = [*reference.known, "<s>", "</s>", "<unk>"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_per_language_thresholds_drop_only_corrupted_text(spark):
    clean_rows = [
        *((seed, generate_prose(seed, 200), "ka") for seed in range(150)),
        *(
            (seed, generate_prose(seed, 200, OTHER_SYLLABLES), "ab")
            for seed in range(150, 300)
        ),
        *((seed, generate_prose(seed, 50), None) for seed in range(300, 305)),
        *[(None, generate_prose(1_000, 70_000), "ka")] * 2,
    ]
    # Deliberately corrupted text.
    corrupted_rows = [
        (400, generate_prose(400, 200).replace(" ", "$$$ "), lang)
        for lang in ("ka", "xx", None)
    ]
    corrupted_rows += [(401, "kakaka " * 200, "ka"), (401, "### " * 9, "ab")]
    docs = documents(spark, clean_rows + corrupted_rows)
    trusted_ids = ids(spark, [*range(20, 280), 20, None, 999])
    by_lang = {row.lang: row for row in classify_quality(docs, trusted_ids).collect()}
    assert (
        by_lang["ka"].threshold
        < by_lang[None].threshold
        == by_lang["xx"].threshold
        <= by_lang["ab"].threshold
    )
    assert {lang for lang, row in by_lang.items() if row.is_calibrated} == {"ka", "ab"}
    result = drop_low_quality(docs, trusted_ids, training_documents=120)
    assert result.dtypes == docs.dtypes and has_same_rows(
        result.select("doc_id", "text", "lang"), clean_rows
    )


def test_thresholds_and_predictions_match_reference_across_sample_sizes(spark):
    sizes = {"a": 3, "b": 20, "c": 80, "d": 100, "e": 130, "untrusted": 10}
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (n, generate_prose(n, 30, OTHER_SYLLABLES[: 9 if lang == "d" else 4]), lang)
        for n, lang in enumerate(languages)
    ]
    trusted_ids = [doc_id for doc_id, _, lang in rows if lang != "untrusted"]
    settings = {"quantile": 0.8, "tolerance": 1.01, "stutters_unknown": False}
    predictions = sorted(
        classify_quality(
            documents(spark, rows), ids(spark, trusted_ids), **settings
        ).collect()
    )

    held_out = [
        doc_id for doc_id in trusted_ids if predictions[doc_id].text_hash % 3 == 0
    ]
    reference = ReferenceKneserNeyModel(
        [rows[doc_id][1] for doc_id in trusted_ids if doc_id not in held_out], 3
    )
    scores = [round(reference.log_perplexity(text), 3) for _, text, _ in rows]
    global_quantile = np.quantile([scores[doc_id] for doc_id in held_out], 0.8)
    for prediction, score in zip(predictions, scores, strict=True):
        lang_scores = [
            scores[doc_id]
            for doc_id in held_out
            if languages[doc_id] == prediction.lang
        ]
        lang_quantile = np.quantile(lang_scores or [global_quantile], 0.8)
        threshold = 1.01 * 10 ** max(
            lang_quantile,
            np.average(
                [lang_quantile, global_quantile], weights=[len(lang_scores), 10]
            ),
        )
        assert (prediction.threshold, prediction.kept) == (
            pytest.approx(threshold),
            10**score <= threshold,
        )
    assert {prediction.kept for prediction in predictions} == {True, False}


def test_keeps_all_rows_without_trusted_documents(spark):
    predictions = classify_quality(
        documents(spark, make_edge_case_rows()), ids(spark, []), tolerance=1
    )
    assert has_same_rows(
        predictions.select("doc_id", "kept"),
        [(doc_id, True) for doc_id, _ in make_edge_case_rows()],
    )


def test_empty_input(spark):
    assert classify_quality(documents(spark, []), ids(spark, [1])).isEmpty()


def test_accuracy_on_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(large_sample_dir, "labels")
    }
    trusted_ids = ids(
        spark, [doc_id for doc_id, quality in labels.items() if quality and doc_id % 2]
    )
    predictions = classify_quality(
        spark.read.parquet(f"{large_sample_dir}/documents.parquet"), trusted_ids
    ).collect()
    good_kept, bad_kept = (
        [
            row.kept
            for row in predictions
            if row.doc_id % 2 == 0 and labels.get(row.doc_id) == q
        ]
        for q in (1, 0)
    )
    assert sum(good_kept) > 0.98 * len(good_kept) and sum(bad_kept) < 0.1 * len(
        bad_kept
    )


def test_query_classifies_every_document(spark, sample_dir):
    classified_ids = (
        queries.document_quality(spark, sample_dir)
        .filter("kept IS NOT NULL")
        .select("doc_id")
    )
    assert has_same_rows(
        classified_ids,
        [(row["doc_id"],) for row in read_stored_rows(sample_dir, "documents")],
    )
