"""Tests for count-based quality heuristics and the n-gram likelihood ratio."""

from collections import Counter
from math import log

import pytest

from slotsync.llm.quality import fit_weights, score_quality, filter_by_quality
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text
from tests.rows import make_df, values

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", zip(doc_ids))


def test_counts_match_brute_force_and_only_heuristics_apply_without_trusted_docs(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        "a b c d a b c\n\n \n \nx\nx\nx\r\n#*$%&|<>!",
        "a a a a",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    rows = [*make_edge_case_docs(), *enumerate(texts)]
    docs = make_corpus(spark, rows)
    scored_df = score_quality(docs, fit_weights(docs, ids(spark, [None, 999])))
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(
        scored_df.select(
            "doc_id", *COUNT_COLUMNS, "kept", "log_ratio", "`a.b c`"
        ).collect(),
        [(*row, not row[-1], 0.0, "extra") for row in expected],
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["a b c " * 4_000, "a b x x " * 3_000, "c a b"]
    buckets = 1 << 15

    def ngrams(text):
        tokens = text.split()
        return [*tokens, *zip([None, *tokens], tokens)]

    raw_counts = Counter(ngram for text in texts for ngram in ngrams(text))
    target_counts = Counter(ngrams(texts[0]))

    def compute_weight(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return log(
            (target_counts[ngram] + buckets * raw_prob)
            / (target_counts.total() + buckets)
            / raw_prob
        )

    docs = make_corpus(spark, enumerate(texts))
    scored_df = score_quality(docs, fit_weights(docs, ids(spark, [0, 0]), buckets))
    expected = [
        sum(map(compute_weight, ngrams(text))) / len(ngrams(text)) for text in texts
    ]
    actual = [ratio for _, ratio in values(scored_df, "doc_id", "log_ratio")]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_filter_keeps_unlabelled_prose_and_drops_low_quality_docs(spark):
    low_quality = [
        (seed, random_text(seed, 200).replace(" ", " | ")) for seed in range(100, 110)
    ]
    docs = make_corpus(
        spark, [*((seed, random_text(seed, 200)) for seed in range(100)), *low_quality]
    )
    filtered_df = filter_by_quality(
        docs, fit_weights(docs, ids(spark, range(60)), max_trusted=50)
    )
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == list(range(100))


def test_duplicate_texts_do_not_change_weights(spark):
    rows = [(seed, random_text(seed, 200)) for seed in range(20)]
    duplicates = [
        rows[0],
        rows[19],
        (None, rows[19][1]),
        (-1, rows[1][1]),
        (2, rows[3][1]),
    ] * 30
    trusted_ids = ids(spark, range(10))
    weights = fit_weights(make_corpus(spark, rows), trusted_ids)
    assert fit_weights(make_corpus(spark, duplicates + rows), trusted_ids) == weights


def test_empty_input_returns_no_scores(spark):
    docs = make_corpus(spark, [])
    assert score_quality(docs, fit_weights(docs, ids(spark, []))).collect() == []
