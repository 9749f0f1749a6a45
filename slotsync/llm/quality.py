"""Score document quality using count-based heuristics and similarity to trusted text.

Similarity is the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by document length. Only native Spark expressions are
used, and little text is shuffled apart from duplicates.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.sql import prevent_inlining
from slotsync.llm.corpus import (
    TEXT,
    TEXT_KEY,
    WORD_PATTERN,
    extend,
    let,
    materialize,
    repartition_if_small,
    words,
)
from slotsync.operators.bloom import BloomFilter
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.workspace import Workspace

BUCKETS = 1 << 14
MAX_TRUSTED = 200_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# In nats per n-gram. Good text scores about 0, or slightly lower when the trusted sample is small.
THRESHOLD = -0.35

# Weights are fixed-point integers in units of 1 / WEIGHT_SCALE nats, so their sums are exact.
WEIGHT_SCALE = 10_000

# Matches alphanumeric runs and punctuation runs. The optional space and the first alternative do
# not affect the tokens, but avoid a slow Unicode class lookup for most characters.
_TOKEN_PATTERN = r" ?([a-z]+[\p{L}\p{N}]*|[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+)"
_TOKENS = f"regexp_extract_all({TEXT}, r'{_TOKEN_PATTERN}', 1)"

# One key per trigram of the word array ``w``: hash in the high 32 bits, position in the low 32.
_WINDOW_KEYS = """transform(slice(w, 3, size(w)),
    (word, i) -> shiftleft(xxhash64(w[i], w[i + 1], word), 32) | i)"""

# Entries of the sorted ``keys`` that have the same hash as an adjacent entry.
_DUPLICATE_CANDIDATES = """array_distinct(flatten(zip_with(
    slice(keys, 1, size(keys)), slice(keys, 2, size(keys)),
    (key, later) -> if(shiftright(key ^ later, 32) = 0, array(key, later), array()))))"""


def fit_weights(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
) -> list[int]:
    """Return the target-to-raw log probability ratio per bucket of hashed unigrams and bigrams.

    The raw multinomial is fitted on the distinct texts in ``docs``, so duplicates do not lower a
    text's score. The target is fitted on the distinct texts with a ``doc_id`` in ``trusted_ids``,
    limited to the ``max_trusted`` ids with the smallest hashes. It is smoothed towards the raw
    distribution, so all weights are zero if there is no trusted text.
    """
    ids = trusted_ids.select("doc_id").dropna().distinct()
    sample = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    flagged_docs = repartition_if_small(docs.select("doc_id", "text")).join(
        F.broadcast(select_columns(sample, "doc_id", trusted="true")), "doc_id", "left"
    )
    with Workspace(docs.sparkSession, "quality") as workspace:
        count_rows = _count_by_bucket(
            _deduplicate_texts(flagged_docs, workspace), num_buckets
        ).collect()

    counts = {row.bucket: (row.raw, row.target) for row in count_rows}
    raw_total = sum(row.raw for row in count_rows)
    target_total = sum(row.target for row in count_rows)

    def compute_weight(raw_count: int, target_count: int) -> int:
        raw_prob = (raw_count + 1) / (raw_total + num_buckets)
        target_prob = (target_count + num_buckets * raw_prob) / (
            target_total + num_buckets
        )
        return round(WEIGHT_SCALE * log(target_prob / raw_prob))

    return [
        compute_weight(*counts.get(bucket, (0, 0))) for bucket in range(num_buckets)
    ]


def score_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality metrics, ``log_ratio`` (in nats per n-gram) and a ``kept`` flag to every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
    a word and duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more
    than once). ``base_failed`` flags documents with fewer than 50 words, or with over half their
    words repeated. A document is kept if it passes these checks and its log ratio is at least
    ``threshold``.

    Null or empty text has zero metrics and log ratio, and fails. Rows are scored independently, so
    ids may be null or duplicated. Existing columns with these names are overwritten.
    """
    metric_exprs = {
        "n_words": "bigint(size(w))",
        "word_chars": "bigint(length(concat_ws('', w)))",
        "n_symbols": f"bigint(regexp_count({TEXT}, '[#*$%&|<>]'))",
        "n_dup_lines": f"bigint({_count_repeated_lines()})",
        "n_repeat_words": f"bigint({_count_repeated_words()})",
        "log_ratio": _log_ratio(weights),
    }
    tokenized = select_columns(
        repartition_if_small(docs), "text", doc="struct(*)", w=words()
    )
    # Spark interprets expressions inside a lambda, but uses codegen for steps projected as columns.
    keyed = with_column_exprs(
        with_column_exprs(tokenized, keys=f"sort_array({_WINDOW_KEYS})"),
        suspects=_DUPLICATE_CANDIDATES,
    )
    fields = ", ".join(f"{sql} AS {name}" for name, sql in metric_exprs.items())
    with_metrics = select_columns(
        keyed, "doc", figures=prevent_inlining(f"struct({fields})")
    )
    failed_expr = f"""figures.n_words < {MIN_WORDS}
        OR 100 * figures.n_repeat_words > {MAX_REPEAT_PERCENT} * figures.n_words"""
    output_exprs = {
        **{name: f"figures.{name}" for name in metric_exprs if name != "log_ratio"},
        "base_failed": failed_expr,
        "kept": f"NOT ({failed_expr}) AND figures.log_ratio >= double('{threshold}')",
        "log_ratio": "figures.log_ratio",
    }
    passthrough_cols = [
        with_metrics.doc[name].alias(name) for name in docs.drop(*output_exprs).columns
    ]
    return extend(with_metrics, **output_exprs).select(*passthrough_cols, *output_exprs)


def filter_by_quality(
    docs: DataFrame, weights: Sequence[int], threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, preserving the input columns."""
    scored = score_quality(
        select_columns(docs, "text", whole="struct(*)"), weights, threshold
    )
    return scored.filter("kept").select("whole.*")


def _deduplicate_texts(flagged_docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per distinct ``text``, flagged as ``trusted`` if any of its input rows is.

    Only rows with a potentially duplicated hash are shuffled, and those are compared by full text.
    """
    keyed = select_columns(flagged_docs, "text", "trusted", text_key=TEXT_KEY)
    key_counts = aggregate(keyed, ["text_key"], copies="count(1)")
    duplicate_keys, metrics = materialize(key_counts.filter("copies > 1"), workspace)
    bloom_filter = BloomFilter.of(duplicate_keys, "text_key", metrics["rows"])
    probed = bloom_filter.probe(keyed, "text_key", "may_repeat")
    deduplicated = aggregate(
        probed.filter("may_repeat"), ["text"], trusted="max(trusted)"
    )
    return probed.filter("NOT may_repeat").select("text", "trusted").union(deduplicated)


def _count_by_bucket(texts: DataFrame, num_buckets: int) -> DataFrame:
    tokens = select_columns(texts, "trusted", tokens=prevent_inlining(_TOKENS))
    exploded = tokens.selectExpr("*", "posexplode(tokens) AS (i, token)")
    bigrams = with_column_exprs(exploded, previous="get(tokens, i - 1)")
    features = select_columns(
        bigrams,
        "trusted",
        bucket=f"explode(array({', '.join(_hashed_features(num_buckets))}))",
    )
    return aggregate(features, ["bucket"], raw="count(1)", target="count(trusted)")


def _hashed_features(num_buckets: int) -> list[str]:
    """Build SQL for the hash buckets of the unigram ``token`` and its bigram with ``previous``."""
    return [
        f"pmod(hash({ngram}), {num_buckets})"
        for ngram in ("token", "2, previous, token")
    ]


def _log_ratio(weights: Sequence[int]) -> str:
    weight_expr = " + ".join(
        f"weights[{bucket}]" for bucket in _hashed_features(len(weights))
    )
    previous_tokens = "slice(concat(array(string(NULL)), tokens), 1, size(tokens))"
    token_weights = (
        f"zip_with(tokens, {previous_tokens}, (token, previous) -> {weight_expr})"
    )
    return let(
        f"""aggregate({token_weights}, 0L, (sum, one) -> sum + one)
            / (2L * {WEIGHT_SCALE} * greatest(size(tokens), 1))""",
        weights=f"cast(split('{','.join(map(str, weights))}', ',') AS array<bigint>)",
        tokens=_TOKENS,
    )


def _count_repeated_lines() -> str:
    return let(
        "size(lines) - size(array_distinct(lines))",
        lines=f"filter(split({TEXT}, '\\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    )


def _count_repeated_words() -> str:
    """Build SQL to count words in repeated trigrams. Only ``suspects`` are compared by text."""
    return let(
        "size(array_distinct(flatten(transform(twice.at, at -> array(at, at + 1, at + 2)))))",
        windows="""sort_array(transform(transform(suspects, key -> int(key & 4294967295L)),
            i -> named_struct('gram', concat_ws(' ', w[i], w[i + 1], w[i + 2]), 'at', i)))""",
        twice="""filter(windows,
            (one, j) -> one.gram IN (get(windows, j - 1).gram, get(windows, j + 1).gram))""",
    )
