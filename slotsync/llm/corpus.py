"""Shared corpus helpers for word tokenization, document keys and materialization.

A corpus has the columns ``doc_id`` (an integer) and ``text``. IDs may be null or duplicated, so
documents use a composite key of ``doc_id`` and ``text_key``, a hash of the text.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.workspace import MaterializedResult, Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT = "coalesce(text, '')"
TEXT_KEY = "xxhash64(text)"
DOCUMENT_KEYS = ("doc_id", "text_key")

SMALL_INPUT_BYTES = 64 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: str = TEXT) -> str:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return rf"array_remove(split(regexp_replace({text}, r'[\x09-\x0D]', ' '), ' '), '')"


def lower_ascii(text: str = TEXT) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def let(body: str, /, **bindings: str) -> str:
    """Bind names in ``body`` to expressions that are evaluated once per row.

    A regular column would be inlined into array functions and evaluated once per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns, replacing existing columns of the same name (case-insensitive)."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def join_document_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join per-document results onto ``docs_df``.

    ``results_df`` must have at most one row per ``doc_id`` and ``text_key``.
    """
    result_columns = [name for name in results_df.columns if name not in DOCUMENT_KEYS]
    # Hashing before the join keeps the text out of the shuffle unless the caller reads it.
    join_key = f"key_{uuid4().hex}"
    keyed_df = extend(docs_df.drop(*result_columns), **{join_key: TEXT_KEY}).alias(
        "doc"
    )
    join_condition = F.expr(
        f"doc.doc_id <=> found.doc_id AND {join_key} = found.text_key"
    )
    joined_df = keyed_df.join(results_df.alias("found"), join_condition, "left")
    return joined_df.select(
        "doc.*", *(f"found.{name}" for name in result_columns)
    ).drop(join_key)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame if it has too few input files to use all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if size_bytes <= SMALL_INPUT_BYTES and 0 < len(rows.inputFiles()) < parallelism / 2:
        return rows.repartition(parallelism)
    return rows


def get_partition_count(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed for ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each write finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    rows: DataFrame, workspace: Workspace, /, **metrics: str
) -> MaterializedResult:
    """Write an intermediate result to shared storage and clean up its shuffle files."""
    with shuffles_released(rows.sparkSession):
        return workspace.save(rows, **metrics)


def add_global_rank(
    rows: DataFrame, order_by: list[str], workspace: Workspace
) -> DataFrame:
    """Add a zero-based ``rank`` ordered by ``order_by``, avoiding a single-partition sort."""
    sorted_df = with_column_exprs(
        rows.orderBy(*map(F.expr, order_by)), place="monotonically_increasing_id()"
    )
    # These IDs store the partition ID in the upper bits and the row index in the lower 33 bits.
    indexed_df = with_column_exprs(
        materialize(sorted_df, workspace).rows, part="shiftright(place, 33)"
    )
    partition_sizes_df = aggregate(indexed_df, ["part"], size="count(1)")
    offsets_df = select_columns(
        partition_sizes_df, "part", before="sum(size) OVER (ORDER BY part) - size"
    )
    joined_df = attach(indexed_df, offsets_df, ["part"], "inner")
    return select_columns(
        joined_df, *rows.columns, rank="before + place - shiftleft(part, 33)"
    )
