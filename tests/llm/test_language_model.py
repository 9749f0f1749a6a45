"""Tests for the Kneser-Ney language model and its storage."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from slotsync.llm import language_model, ngram_counts
from slotsync.llm.hash_arrays import MappedTable, serialize_shard, assign_shards
from slotsync.llm.ngram_counts import serialize_counts, deserialize_counts
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_mapped_table_lookup_matches_only_stored_keys(tmp_path, key_type):
    rng = np.random.default_rng(1)
    keys = rng.integers(2**64, size=20_000, dtype=np.uint64)
    fields = rng.integers(1, [[3], [2**40]], size=(2, len(keys)))
    stored_mask = (np.arange(len(keys)) % 2 == 0) & (assign_shards(keys, 3) != 1)
    for shard in (0, 2):
        shard_mask = stored_mask & (assign_shards(keys, 3) == shard)
        (shard_dir := tmp_path / f"shard={shard}").mkdir()
        (shard_dir / "part-0").write_bytes(
            serialize_shard(keys[shard_mask], fields[:, shard_mask], key_type)
        )
    assert np.array_equal(
        MappedTable(tmp_path, 3, 2).look_up(keys), fields * stored_mask
    )


def test_counts_serialization_round_trip():
    counts = np.array([[1, 2**40, 255], [0, 0, 0], [256, 3, 2**62]])
    assert np.array_equal(deserialize_counts(serialize_counts(counts)), counts)


def test_model_classes_unpickle_without_slotsync_installed():
    script = "import pickle, sys; sys.modules['slotsync'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(
        [language_model.ModelStore, language_model.LanguageModel]
    )
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def test_reference_model_probabilities_sum_to_one():
    model = plain.KneserNey([random_text(seed, 500) for seed in range(20)], order=3)
    for context in [
        (" start", " start"),
        ("ka", "lo"),
        ("never", "ka"),
        ("never", "seen"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.tokens, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("training", "order", "mounted"),
    [
        (make_edge_case_docs(), 4, True),
        (make_edge_case_docs()[:9], 1, False),
        (make_edge_case_docs()[:3], 2, True),
        ([], 2, True),
    ],
    ids=["many shards", "files handed out by Spark", "no words", "no rows"],
)
def test_scores_match_reference_model(
    spark, workspace, monkeypatch, training, order, mounted
):
    monkeypatch.setattr(language_model.ModelStore, "is_mounted", mounted)
    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", 4)
    model_dir = workspace.path()
    language_model.train(
        make_corpus(spark, training), model_dir, order, shard_entries=1_000
    )
    model = language_model.load(spark, model_dir)
    reference_model = plain.KneserNey([text for _, text in training], order)
    docs = [
        *make_edge_case_docs(),
        (20, "KA Lo never-seen ka"),
        (21, random_text(21, 300)),
    ]
    assert_same_rows(
        [
            row[:5]
            for row in language_model.score(make_corpus(spark, docs), model).collect()
        ],
        [(doc_id, *reference_model.scores(text)) for doc_id, text in docs],
    )
    assert language_model.score(make_corpus(spark, []), model).collect() == []
