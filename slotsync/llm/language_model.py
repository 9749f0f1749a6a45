"""Train an interpolated modified Kneser-Ney language model and score texts with it.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1999). Tokens are ASCII-lowercased words plus one end token per text. No pruning is applied.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from slotsync.files import Folder
from slotsync.llm.arrays import lengths_to_offsets, iter_text_slices
from slotsync.llm.corpus import (
    TEXT,
    get_partition_count,
    add_global_rank,
    materialize,
    shuffles_released,
    repartition_if_small,
)
from slotsync.llm.hash_arrays import (
    MappedTable,
    extend_hashes,
    hash_rows,
    serialize_shard,
)
from slotsync.llm.ngram_counts import (
    CONTEXT_FIELDS,
    END,
    FIRST_WORD,
    SLICE_BYTES,
    START,
    SUMMARY_COLUMNS,
    count_highest_order,
    count_lower_order,
    encode_sentences,
    deserialize_counts,
    count_words,
)
from slotsync.operators.columns import with_column_exprs, select_columns
from slotsync.workspace import Workspace

MANIFEST = "model.json"
SHARD_ENTRIES = 600_000
UNIGRAM_PRIOR = 0.1

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORES = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"


class ModelStore(NamedTuple):
    """Path prefix and shard counts for a model's vocabulary and n-gram tables."""

    prefix: str
    word_shards: int
    gram_shards: int

    @property
    def is_mounted(self) -> bool:
        """Whether executors can memory-map the files in place. If not, Spark distributes copies."""
        return self.prefix.startswith("file:")

    def words(self) -> MappedTable:
        """Open the vocabulary, which maps each word hash to its token id and count."""
        return MappedTable(self._local("words"), self.word_shards, fields=2)

    def grams(self, order: int, max_order: int) -> MappedTable:
        """Open the table of counts by n-gram hash, with context statistics below ``max_order``."""
        num_fields = 1 if order == max_order else 1 + CONTEXT_FIELDS
        return MappedTable(self._local(f"grams{order}"), self.shards(order), num_fields)

    def shards(self, order: int) -> int:
        """Return the number of shards for n-grams of the given order."""
        return (
            self.gram_shards
            if order > 1
            else max(self.word_shards, self.gram_shards // 4)
        )

    def _local(self, table_name: str) -> Path:
        path = Path(f"{self.prefix.removeprefix('file:')}-{table_name}")
        return path if self.is_mounted else Path(SparkFiles.get(path.name))


class LanguageModel(NamedTuple):
    """A trained model: its stored arrays, the training totals, and the discounts per order."""

    store: ModelStore
    texts: int
    tokens: int
    distinct_tokens: int
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]


def train(
    docs_df: DataFrame,
    model_dir: str,
    order: int = 3,
    shard_entries: int = SHARD_ENTRIES,
) -> LanguageModel:
    """Count all n-grams in ``text`` up to ``order`` and save the model to a new directory.

    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored.
    Empty input yields a model that contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    folder = Folder(docs_df.sparkSession, model_dir)
    if folder.has(MANIFEST):
        raise FileExistsError(f"There is already a model in {model_dir}")
    texts_df = repartition_if_small(select_columns(docs_df, text=TEXT))
    text_count = docs_df.count()
    with Workspace(docs_df.sparkSession, "words") as workspace:
        word_counts_df, word_stats = materialize(
            count_words(texts_df), workspace, total="coalesce(sum(count), 0)"
        )
        token_count = word_stats["total"] + text_count
        shard_counts = (
            get_partition_count(entries, shard_entries)
            for entries in (word_stats["rows"], token_count)
        )
        store = ModelStore(f"{folder.path}/{uuid4().hex}", *shard_counts)
        _write_shards(
            store,
            "words",
            _build_vocabulary_files(
                add_global_rank(word_counts_df, ["-count", "word"], workspace), store
            ),
        )

    discounts = []
    summary_exprs = {name: f"coalesce(sum({name}), 0)" for name in SUMMARY_COLUMNS}
    with Workspace(docs_df.sparkSession, "grams") as workspace:
        counts_by_order = {}
        for n in range(order, 0, -1):
            if n == order:
                counts_df = count_highest_order(
                    texts_df, store.words, n, store.shards(n)
                )
            else:
                counts_df = count_lower_order(
                    counts_by_order[n + 1], n, store.shards(n)
                )
            counts_by_order[n], summary = materialize(
                counts_df, workspace, **summary_exprs
            )
            discounts.insert(0, estimate_discounts(summary))
        for n, blocks_df in counts_by_order.items():
            files_df = blocks_df.mapInArrow(
                partial(_build_ngram_files, n), "shard long, content binary"
            )
            _write_shards(store, f"grams{n}", files_df)

    rare_counts = (summary["once"], summary["twice"])
    empty_context = (
        summary["total"],
        *rare_counts,
        summary["grams"] - sum(rare_counts),
    )
    vocab_size = word_stats["rows"] + (text_count > 0)
    model = LanguageModel(
        store, text_count, token_count, vocab_size, discounts, empty_context
    )
    folder.create_text(MANIFEST, json.dumps(model._asdict()))
    return model


def load(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model saved by ``train``."""
    manifest = json.loads(Folder(spark, model_dir).read_text(MANIFEST))
    model = LanguageModel(**manifest | {"store": ModelStore(*manifest["store"])})
    for table_name in [
        "words",
        *(f"grams{i + 1}" for i in range(len(model.discounts))),
    ]:
        _distribute_shards(spark, model.store, table_name)
    return model


def estimate_discounts(summary: Mapping[str, int]) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    count_of_counts = [
        summary[name] for name in ("once", "twice", "thrice", "four_times")
    ]
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        n - (n + 1) * ratio * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def score(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two log10 probabilities and ``perplexity``.

    ``score`` comes from the full model; ``unigram_score`` is a unigram baseline with add-0.1
    smoothing. All out-of-vocabulary words map to one token. Tasks memory-map the model files, so no
    text is shuffled and processes on the same host share one copy.

    Null or empty text is scored as just the end token. Rows are scored independently, so ids may be
    null or duplicated. Other columns are ignored, and empty input yields an empty result.
    """
    texts_df = repartition_if_small(
        select_columns(docs_df, doc_id="bigint(doc_id)", text=TEXT)
    )
    scores_df = texts_df.mapInArrow(partial(_score_batches, model), SCORES)
    return with_column_exprs(scores_df, perplexity="pow(10, -score / n_tokens)")


def _write_shards(store: ModelStore, table_name: str, files_df: DataFrame) -> None:
    """Write each ``(shard, content)`` row as a raw file using Spark's commit protocol."""
    path = f"{store.prefix}-{table_name}"
    raw_df = select_columns(files_df, "shard", content="string(content)")
    with shuffles_released(files_df.sparkSession):
        raw_df.write.partitionBy("shard").text(path, compression="none")
    _distribute_shards(files_df.sparkSession, store, table_name)


def _distribute_shards(spark: SparkSession, store: ModelStore, table_name: str) -> None:
    if not store.is_mounted:
        spark.sparkContext.addFile(f"{store.prefix}-{table_name}", recursive=True)


def _build_vocabulary_files(words_df: DataFrame, store: ModelStore) -> DataFrame:
    def serialize_vocabulary_shard(shard: pa.Table) -> pa.Table:
        token_ids = shard["rank"].to_numpy() + FIRST_WORD
        values = np.stack([token_ids, shard["count"].to_numpy()])
        content = serialize_shard(
            shard["word"].to_numpy().view(np.uint64), values, np.uint64
        )
        return pa.table({"shard": shard["shard"][:1], "content": [content]})

    shard_expr = f"shiftright(shiftrightunsigned(word, 32) * {store.word_shards}, 32)"
    words_by_shard = with_column_exprs(words_df, shard=shard_expr).groupBy("shard")
    return words_by_shard.applyInArrow(
        serialize_vocabulary_shard, "shard long, content binary"
    )


def _build_ngram_files(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
            ngram_counts = deserialize_counts(block.as_py())
            content = serialize_shard(
                hash_rows(ngram_counts[:order]), ngram_counts[order:], np.uint32
            )
            yield pa.record_batch({"shard": [shard], "content": [content]})


def _score_batches(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    order = len(model.discounts)
    vocabulary = model.store.words()
    tables = [model.store.grams(n, order) for n in range(1, order + 1)]
    unigram_total = model.tokens + UNIGRAM_PRIOR * (model.distinct_tokens + 1)
    for docs in iter_text_slices(batches, SLICE_BYTES):
        token_ids, counts, offsets = encode_sentences(docs["text"], vocabulary, order)
        counts[token_ids == END] = model.texts
        is_token = token_ids != START
        doc_lengths = np.diff(offsets) - (order - 1)
        probabilities = _compute_probabilities(model, tables, token_ids)[is_token]
        counts = counts[is_token]
        sum_per_doc = partial(
            np.add.reduceat, indices=lengths_to_offsets(doc_lengths)[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": doc_lengths,
                "n_known": sum_per_doc(np.sign(counts)),
                "unigram_score": sum_per_doc(
                    np.log10((counts + UNIGRAM_PRIOR) / unigram_total)
                ),
                "score": sum_per_doc(np.log10(probabilities)),
            }
        )


def _compute_probabilities(
    model: LanguageModel, tables: list[MappedTable], token_ids: np.ndarray
) -> np.ndarray:
    """Compute each token's probability given its context, interpolating from the lowest order."""
    probabilities = np.full(len(token_ids), 1 / (model.distinct_tokens + 1))
    context_keys = np.zeros(len(token_ids), np.uint64)
    context_stats = model.empty_context
    for table, discounts in zip(tables, model.discounts):
        keys = extend_hashes(context_keys, token_ids)
        ngram_stats = table.look_up(keys)
        total, *successor_counts = context_stats
        discounted_counts = ngram_stats[0] - np.array([0, *discounts]).take(
            ngram_stats[0], mode="clip"
        )
        backoff_mass = sum(
            discount * count for discount, count in zip(discounts, successor_counts)
        )
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
        context_keys = np.roll(keys, 1)
        context_stats = np.roll(ngram_stats[1:], 1, axis=1)
    return probabilities
