"""Test each corpus job against a brute-force reference on the full sample tables."""

import html
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from duckdb import connect
from tokenizers import Tokenizer

from slotsync.llm import jobs
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.rows import stored_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_repeated_bytes(spark, sample_dir, docs):
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            len(spans),
            digest(deduped_bytes),
        )
        for doc_id, spans, deduped_bytes in plain.without_repeated_bytes(docs, 50)
    ]
    assert_same_rows(jobs.repeated_bytes(spark, sample_dir).collect(), expected)


def test_repeated_passages(spark, sample_dir, docs):
    sizes = {doc_id: len(plain.words(text)) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_words),
            digest(" ".join(deduped_words)),
        )
        for doc_id, _, deduped_words in plain.without_repeated_words(docs, 50)
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir).collect(), expected)


def test_document_likelihoods(spark, sample_dir, docs):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs}
    model = plain.KneserNey(
        [text for doc_id, text in docs if not held_out[doc_id]], order=3
    )
    expected = []
    for doc_id, text in docs:
        num_tokens, num_in_vocab, *scores = model.scores(text)
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                num_tokens,
                num_in_vocab,
                model.token_total,
                *scores,
            )
        )
    rows = jobs.document_likelihoods(spark, sample_dir).collect()
    assert_same_rows([row[:7] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_near_duplicates(spark, sample_dir, docs):
    docs = sorted(docs)
    fingerprints = [plain.simhash(text) for _, text in docs]
    expected = [
        (doc_id, f"{fingerprint:016x}", docs[root][0])
        for (doc_id, _), fingerprint, root in zip(
            docs, fingerprints, plain.cluster_fingerprints(fingerprints, 3)
        )
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample_dir).collect(), expected)


def test_packed_sequences(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        chunk_ends = list(reversed(range(len(token_ids), 0, -1024)))
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, crc32(token_ids[start:end]))
            )
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    remaining_capacities = plain.best_fit_remaining_capacities(
        sorted((row.length for row in rows), reverse=True), 1024
    )
    assert len({row.sequence_id for row in rows}) == len(remaining_capacities)


def test_document_secrets(spark, sample_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = plain.find_secret_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (kind_counts["assign"], kind_counts["access"], kind_counts["hex"])
        expected.append((doc_id, *counts, digest(serialized_spans), serialized_spans))
    rows = jobs.document_secrets(spark, sample_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert any(row.n_live for row in rows)


def test_document_quality(spark, sample_dir, docs):
    rows = jobs.document_quality(spark, sample_dir).collect()
    expected = [(doc_id, *plain.quality_counts(text)) for doc_id, text in docs]
    assert_same_rows([row[:7] for row in rows], expected)
    labels = {
        row["doc_id"]: row["quality"] == 1 for row in stored_rows(sample_dir, "labels")
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_nearest_embeddings(spark, sample_dir):
    with connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(jobs.nearest_embeddings(spark, sample_dir).collect(), expected)


def test_mixed_sources(spark, sample_dir):
    sizes, sampled_sizes = Counter(), Counter()
    for row in stored_rows(sample_dir, "documents"):
        sizes[row["source"]] += len(plain.words(row["text"]))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = plain.capped_targets(sizes, weights, sizes.total(), epochs=3)
    for row in jobs.mixed_sources(spark, sample_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)


def test_page_texts(spark, sample_dir):
    expected = []
    for page in stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir).collect(), expected)
