"""Tests for tokenization and best-fit sequence packing."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotsync.llm.packing import OpenBins, pack_documents
from slotsync.llm.tokens import WordwiseTokenizer
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text

BYTE_BPE, WORD_BPE = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
)
TOKENIZERS = [Tokenizer.from_file(file) for file in (BYTE_BPE, WORD_BPE)]
WORDWISE_TOKENIZERS = [WordwiseTokenizer(file) for file in (BYTE_BPE, WORD_BPE)]
TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\u00a0\u2003\x85\x1c'<é1.😀", " ", " ", "s", "the", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1), st.sampled_from([0, 1])
)
def test_wordwise_tokenization_matches_full_text_tokenization(texts, tokenizer_index):
    ids, offsets = WORDWISE_TOKENIZERS[tokenizer_index].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        TOKENIZERS[tokenizer_index].encode(text, add_special_tokens=False).ids
        for text in texts
    ]


@given(st.integers(1, 40), st.lists(st.integers(0, 1000)))
def test_segment_tree_best_fit_matches_linear_scan(capacity, samples):
    lengths = [sample % capacity + 1 for sample in samples]
    bins = OpenBins(capacity)
    used_by_bin = defaultdict(int)
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert offset == used_by_bin[bin_id]
        used_by_bin[bin_id] += length
    remaining = sorted(capacity - used for used in used_by_bin.values())
    assert remaining == sorted(plain.best_fit_remaining_capacities(lengths, capacity))


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_packing_preserves_all_tokens_and_leaves_no_gaps(spark, workspace, docs):
    packed_df = pack_documents(
        make_corpus(spark, docs), workspace, BYTE_BPE, 64, 70_000, shard_pieces=5
    )
    rows = packed_df.collect()
    expected = []
    for doc_id, text in docs:
        encoded = TOKENIZERS[0].encode(text or "", add_special_tokens=False)
        ids = np.array([*encoded.ids, 70_000], "<u4")
        ends = list(reversed(range(len(ids), 0, -64)))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    assert_same_rows([row[:5] for row in rows], expected)

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 64 - row.length
        sequence_lengths[row.sequence_id] += row.length


def test_packing_is_independent_of_partitioning(spark, workspace):
    docs = make_corpus(
        spark, [(seed, random_text(seed, seed % 7)) for seed in range(200)]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(docs.repartition(count), workspace, BYTE_BPE, 40, 2, 80)
        for count in (1, 3)
    )
    assert_same_rows(single_partition_df.collect(), multi_partition_df.collect())
