"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from slotsync.llm import stages
from slotsync.llm.mixing import allocate_capped_targets, plan_mix
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import DOCS_SCHEMA, make_corpus, make_edge_case_docs, random_text
from tests.rows import make_df, values

SCHEMA = f"{DOCS_SCHEMA}, source string"


@pytest.mark.parametrize("budget", [0, 60, 700, 10_000])
def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, budget):
    sizes = {"a": 10, "b": 45, "c": 0, "d": 1_000, "e": 50}
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, "d": 3.0, "e": 0.0}
    rows = [(name, sizes[name], weights[name]) for name in sizes]
    sources_df = make_df(spark, "name string, source_size bigint, weight double", rows)
    targets = dict(
        values(
            allocate_capped_targets(sources_df, budget, max_epochs=3), "name", "target"
        )
    )
    assert targets == pytest.approx(
        plain.capped_targets(sizes, weights, budget, epochs=3)
    )


def test_document_sampling_approximates_targets_and_is_deterministic_per_seed(
    spark, workspace
):
    sources = ["big"] * 600 + ["mid"] * 100 + [None] * 20 + ["unweighted"] * 5
    rows = [
        (doc_id, random_text(doc_id, 1 + doc_id % 40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_corpus(spark, [*rows, (-1, random_text(0, 9_000), "big")], SCHEMA)
    weights_df = make_df(
        spark, "source string, weight int", [("big", 4), ("mid", 1), (None, 1)]
    )
    mix = plan_mix(docs_df, weights_df, workspace)
    report = mix.report().collect()

    sampled_sizes, repeat_counts = Counter(), {}
    for row in report:
        sampled_sizes[row.source] += row.taken
        repeat_counts.setdefault(row.source, set()).add(row.repeats)
    assert repeat_counts == {"big": {0, 1}, "mid": {2, 3}, None: {3}, "unweighted": {0}}
    assert dict(sampled_sizes) == pytest.approx(
        {row.source: row.target for row in report}, abs=5
    )

    mixed_df = mix.apply(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        {row.doc_id: row.repeats for row in report}
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(3), weights_df, workspace).report().collect(),
        report,
    )
    assert set(
        plan_mix(docs_df, weights_df, workspace, seed=1).report().collect()
    ) != set(report)


@pytest.mark.parametrize(
    "large",
    [[(-1, 15_000)], [(-1, 10)] * 1_500, [(-1, 30_000), (-2, 45_000)]],
    ids=["long document", "equal rows", "two long documents"],
)
def test_meets_targets_with_skewed_sampling_keys(spark, workspace, large):
    sources = "abcdefghijklmnop"
    doc_lengths = [*((doc_id, 1 + doc_id % 19) for doc_id in range(3_000)), *large]
    rows = [
        (doc_id, f"{source} " * length, source)
        for source in sources
        for doc_id, length in doc_lengths
    ]
    docs_df = make_df(spark, SCHEMA, rows)
    weights_df = make_df(
        spark, "source string, weight int", [(source, 1) for source in sources]
    )
    mix = plan_mix(docs_df, weights_df, workspace, share=0.5)
    report = mix.report().collect()

    residuals = {row.source: round(row.target) for row in report}
    for row in report:
        residuals[row.source] -= row.taken
    assert max(map(abs, residuals.values())) == 0
    expected = [(row.source, row.doc_id) for row in report for _ in range(row.repeats)]
    assert Counter(values(mix.apply(docs_df), "source", "doc_id")) == Counter(expected)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_plan_assigns_weights_in_code_point_order_and_includes_edge_case_rows(
    spark, docs
):
    sources = ["", "B", "a", "\uffff", "😀", None]
    rows = [(*doc, sources[i % 6]) for i, doc in enumerate(docs * 2)]
    sizes = Counter(dict.fromkeys(sources, 0))
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    targets = plain.capped_targets(
        sizes, dict(zip(sources, [1, 2, 3] * 2)), sizes.total(), epochs=3
    )
    report = (
        stages.plan_source_mix(spark, make_corpus(spark, rows, SCHEMA))
        .report()
        .collect()
    )
    assert_same_rows(
        [row[:4] for row in report],
        [
            (doc_id, len(plain.words(text)), sizes[name], float(targets[name]))
            for doc_id, text, name in rows
        ],
    )
    assert all(0 <= row.repeats <= 3 for row in report)
