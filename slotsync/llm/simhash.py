"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotsync.llm.arrays import lengths_to_offsets
from slotsync.llm.corpus import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    let,
    lower_ascii,
    materialize,
    repartition_if_small,
    join_document_results,
    words,
)
from slotsync.llm.vantage_tree import find_near_duplicate_edges
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.graph import connected_components
from slotsync.operators.joins import attach
from slotsync.workspace import Workspace

VOTES_PER_STEP = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, workspace: Workspace, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's
    ASCII-lowercased word shingles. Documents are linked if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, and
    ``is_first`` flags that document. Fingerprints are deduplicated before the search.

    Text shorter than a shingle is treated as one shingle. Null text or text with no words has
    fingerprint 0 and is linked as usual. Null ids sort last. Duplicate rows are all returned, and
    rows with the same id but different text are separate documents. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), workspace
    ).rows
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, workspace), workspace
    )
    with_roots = attach(
        fingerprints,
        select_columns(components, "root", fingerprint="node"),
        ["fingerprint"],
    )
    members = with_column_exprs(
        with_roots,
        root="coalesce(root, fingerprint)",
        standing="struct(doc_id IS NULL, doc_id, text_key)",
    )
    representatives = aggregate(members, ["root"], first="min(standing)")
    return select_columns(
        attach(members, representatives, ["root"], "inner"),
        *DOCUMENT_KEYS,
        "fingerprint",
        component_id="first.doc_id",
        is_first="standing = first",
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row per group, with all columns, even if its first document is duplicated."""
    wrapped = select_columns(docs, "doc_id", "text", whole="struct(* EXCEPT (text))")
    representatives = select_columns(
        groups.filter("is_first"), *DOCUMENT_KEYS, group="fingerprint"
    )
    joined = join_document_results(
        wrapped,
        aggregate(representatives, [*DOCUMENT_KEYS, "group"], copies="count(1)"),
    )
    row_number_expr = "row_number() OVER (PARTITION BY `group` ORDER BY to_json(whole))"
    deduplicated = (
        with_column_exprs(joined.filter("copies > 1"), turn=row_number_expr)
        .filter("turn = 1")
        .drop("turn")
    )
    unique_docs = joined.filter("copies = 1").unionByName(deduplicated)
    return select_columns(unique_docs.select("whole.*", "text"), *docs.columns)


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the 64-bit SimHash ``fingerprint`` for each row."""
    shingle = ", ".join(f"w[i + {offset}]" for offset in range(shingle_words))
    hashes_expr = let(
        f"""CASE
            WHEN size(w) = 0 THEN array()
            WHEN size(w) < {shingle_words} THEN array(xxhash64(concat_ws(' ', w)))
            ELSE transform(sequence(0, size(w) - {shingle_words}),
                i -> xxhash64(concat_ws(' ', {shingle}))) END""",
        w=words(lower_ascii()),
    )
    texts = repartition_if_small(select_columns(docs, "text", doc_id="bigint(doc_id)"))
    hashed = select_columns(texts, "doc_id", text_key=TEXT_KEY, hashes=hashes_expr)
    return hashed.mapInArrow(
        _simhash_batches, "doc_id long, text_key long, fingerprint long"
    )


def _simhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        shingle_counts = docs["hashes"].value_lengths().to_numpy()
        hash_bytes = docs["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bit_counts = np.zeros((len(docs), 64), np.int64)
        offsets = lengths_to_offsets(shingle_counts).tolist()
        for doc_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
            for chunk_start in range(start, end, VOTES_PER_STEP):
                bits = np.unpackbits(
                    hash_bytes[chunk_start : min(chunk_start + VOTES_PER_STEP, end)]
                )
                bit_counts[doc_idx] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprints = np.packbits(2 * bit_counts > shingle_counts[:, None]).view(
            np.int64
        )
        yield docs.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints)
        )
