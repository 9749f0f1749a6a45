"""Corpus preparation stages with their production settings.

Each stage takes a Spark session, the documents output by the previous stage and the data directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from slotsync.llm import mixing, packing, quality, secret_scan, simhash
from slotsync.llm.corpus import extend, add_global_rank
from slotsync.operators.columns import select_columns
from slotsync.sources.tables import table_path
from slotsync.workspace import Workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
WEIGHT_CYCLE = 3
MAX_EPOCHS = 3


def fit_quality_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> list[int]:
    """Fit n-gram weights, trusting documents that ``labels`` marks high-quality and not toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.fit_weights(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )


def find_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group near-duplicates by SimHash, using 3-word shingles and a Hamming distance of up to 3."""
    workspace = Workspace(spark, "simhash")
    return simhash.find_near_duplicate_groups(
        docs, workspace, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def plan_source_mix(spark: SparkSession, docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix. Source weights cycle through 1, 2, 3 in name order, nulls last."""
    workspace = Workspace(spark, "mix")
    sources = add_global_rank(
        docs.select("source").distinct(), ["source IS NULL", "source"], workspace
    )
    weights = select_columns(sources, "source", weight=f"rank % {WEIGHT_CYCLE} + 1")
    return mixing.plan_mix(docs, weights, workspace, max_epochs=MAX_EPOCHS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules, regardless of id. Null and short texts are dropped."""
    return quality.filter_by_quality(docs, fit_quality_weights(spark, docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group. Texts with no words form a single group."""
    return simhash.deduplicate_by_group(docs, find_duplicate_groups(spark, docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, preserving all rows. Null text stays null."""
    findings = secret_scan.find_secrets(docs, Workspace(spark, "secrets"))
    return extend(secret_scan.redact(docs, findings), n_chars="bigint(length(text))")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample according to the mix plan, emitting each row unchanged zero to three times."""
    return plan_source_mix(spark, docs).apply(docs)


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all rows, including duplicates, returning each piece's position, token ids and checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    workspace = Workspace(spark, "packing")
    pieces = packing.pack_documents(
        docs, workspace, tokenizer_file, SEQUENCE_TOKENS, END_ID
    )
    return extend(pieces, ids_crc32="crc32(ids)").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
