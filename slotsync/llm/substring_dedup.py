"""Deduplicate repeated word sequences using the paths of a compacted de Bruijn graph.

Each k-word window is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix. Following
Minkin, Pham and Medvedev, "TwoPaCo" (2017), the graph is compacted by finding its junctions and
splitting the input sequences there, which takes a fixed number of joins regardless of path length.
"""

from functools import partial

from pyspark.sql import DataFrame

from slotsync.functions.sql import prevent_inlining
from slotsync.llm.corpus import extend, let, materialize, words
from slotsync.llm.repeats import BLOCK_BYTES, WindowConfig, with_repeated_spans
from slotsync.llm.spans import slices_outside_spans
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.workspace import Workspace

CELL_WORDS = 128


def remove_repeated_words(
    docs: DataFrame,
    workspace: Workspace,
    min_words: int = 50,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the ``removed`` word spans and a ``kept`` struct (``text``, ``n_words``) to each row.

    A word is removed if it lies in a window of ``min_words`` words that also occurs in a document
    with a smaller ``doc_id``. Windows are compared on the original input, ignoring differences in
    whitespace. The remaining words are joined with a single space.

    Null text has no words. Rows with the same id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Existing ``removed`` and ``kept`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    window_config = WindowConfig(min_words, of_words=True, cell=CELL_WORDS)
    search_fn = partial(_search_paths, min_words)
    spans_df = with_repeated_spans(
        docs, window_config, search_fn, workspace, block_bytes
    )
    kept_expr = let(
        "named_struct('text', concat_ws(' ', remaining), 'n_words', bigint(size(remaining)))",
        remaining=f"flatten({slices_outside_spans('removed', words(), 'slice', 'size')})",
    )
    return extend(spans_df, kept=kept_expr)


def _search_paths(
    k: int, fragments: DataFrame, _size: int, workspace: Workspace
) -> DataFrame:
    """Split fragments into single-path segments and find the first document containing each path.

    Nodes are only hashes and may collide, so each segment's words are read back from its fragment.
    Two segments belong to the same path only if their words have the same SHA-256 digest.
    """
    tokens_expr = prevent_inlining(words("string(content)"))
    cuts_df = materialize(
        find_junction_positions(
            with_column_exprs(fragments, tokens=tokens_expr), k, workspace
        ),
        workspace,
    ).rows
    segments_df = with_column_exprs(
        fragments.join(cuts_df, "fragment"), tokens=tokens_expr
    ).selectExpr(
        "*",
        """inline(transform(slice(cuts, 2, size(cuts) - 1),
            (cut, i) -> named_struct('first', cuts[i], 'last', cut - 1)))""",
    )
    segment_text_expr = f"concat_ws(' ', slice(tokens, first + 1, last - first + {k}))"
    hashed_df = select_columns(
        segments_df,
        "fragment",
        "first",
        "last",
        "first_doc",
        path=f"unhex(sha2({segment_text_expr}, 256))",
    )
    occurrences_df = materialize(hashed_df, workspace).rows
    first_docs_df = aggregate(occurrences_df, ["path"], first_doc="min(first_doc)")
    return attach(
        occurrences_df.drop("first_doc"), first_docs_df, ["path"], "inner"
    ).drop("path")


def find_junction_positions(
    tokenized_df: DataFrame, k: int, workspace: Workspace
) -> DataFrame:
    """Return ``cuts``, the sorted offsets in ``tokens`` where junctions start, per ``fragment``.

    A junction is a node with multiple incoming or outgoing edges, or where a fragment starts or
    ends. Any fragment that enters the path between two junctions therefore traverses all of it.
    """
    hashed_df = select_columns(
        tokenized_df,
        "fragment",
        codes=prevent_inlining("transform(tokens, t -> xxhash64(t))"),
    )
    positions_df = with_column_exprs(
        hashed_df, place=f"explode(sequence(0, size(codes) - {k - 1}))"
    )
    occurrences_df = select_columns(
        positions_df,
        "fragment",
        "place",
        node=f"xxhash64(slice(codes, place + 1, {k - 1}))",
        # Hash of the incoming and outgoing edges; 0 at the start or end of a fragment.
        passage=f"""if(place IN (0, size(codes) - {k - 1}), 0,
            xxhash64(codes[place - 1], codes[place + {k - 1}]))""",
    )
    nodes_df = aggregate(
        occurrences_df, ["node"], low="min(passage)", high="max(passage)"
    )
    junctions_df, metrics = materialize(
        nodes_df.filter("low <> high OR low = 0").select("node"), workspace
    )
    # Few nodes are junctions, so a Bloom filter drops most rows before the join. Use an inner join
    # because Spark would push a semi-join below the Bloom filter probe.
    probed_df = BloomFilter.of(junctions_df, "node", metrics["rows"]).probe(
        occurrences_df, "node", "likely"
    )
    matched_df = attach(probed_df.filter("likely"), junctions_df, ["node"], "inner")
    return aggregate(matched_df, ["fragment"], cuts="sort_array(collect_list(place))")
