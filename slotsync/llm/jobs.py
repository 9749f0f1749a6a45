"""Jobs that run each corpus operator on a full table in a data directory, with compact output."""

from pyspark.sql import DataFrame, SparkSession

from slotsync.functions.sql import literals
from slotsync.llm import language_model, quality, secret_scan, stages
from slotsync.llm.corpus import TEXT
from slotsync.llm.html_text import with_main_text
from slotsync.llm.substring_dedup import remove_repeated_words
from slotsync.llm.suffix_dedup import remove_repeated_bytes
from slotsync.llm.top_k import quantize_embeddings, top_k
from slotsync.operators.columns import select_columns
from slotsync.sources.tables import table_path
from slotsync.workspace import Workspace

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 10 = 0, true)"
_REMOVED_LENGTH = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return stages.pack_sequences(spark, _read(spark, data_dir), data_dir).drop("ids")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document, and count live secrets and widely copied examples."""
    docs_df = _read(spark, data_dir)
    findings = secret_scan.find_secrets(docs_df, Workspace(spark, "secrets"))

    def build_count_expr(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.{field} = '{value}')))"

    def build_spans_expr(secrets_expr: str) -> str:
        spans_expr = (
            f"transform({secrets_expr}, s -> concat(s.kind, ':', s.start, ':', s.end))"
        )
        return f"concat_ws(',', {spans_expr})"

    high_confidence_expr = f"filter(secrets, s -> s.kind IN ({literals(secret_scan.HIGH_CONFIDENCE_KINDS)}))"
    return select_columns(
        secret_scan.with_secrets(docs_df, findings),
        "doc_id",
        **{
            f"n_{kind}": build_count_expr("kind", kind)
            for kind in secret_scan.HIGH_CONFIDENCE_KINDS
        },
        base_sha256=f"sha2({build_spans_expr(high_confidence_expr)}, 256)",
        spans=build_spans_expr("secrets"),
        n_live=build_count_expr("verdict", "live"),
        n_examples=build_count_expr("verdict", "example"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics, n-gram similarity to trusted text and keep/drop decision."""
    docs_df = _read(spark, data_dir).select("doc_id", "text")
    return quality.score_quality(
        docs_df, stages.fit_quality_weights(spark, docs_df, data_dir)
    ).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding with an id divisible by 100."""
    vectors_df = quantize_embeddings(_read(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document, and summarize the result."""
    return select_columns(
        remove_repeated_bytes(
            _read(spark, data_dir), Workspace(spark, "bytes"), min_length=50
        ),
        "doc_id",
        n_bytes=f"bigint(octet_length({TEXT}))",
        n_removed=_REMOVED_LENGTH,
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target weights and report the words sampled from each document."""
    return stages.plan_source_mix(spark, _read(spark, data_dir)).report()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate group."""
    return select_columns(
        stages.find_duplicate_groups(spark, _read(spark, data_dir)),
        "doc_id",
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    pages_df = with_main_text(_read(spark, data_dir, "pages"))
    return select_columns(
        pages_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document, and summarize the result."""
    return select_columns(
        remove_repeated_words(
            _read(spark, data_dir), Workspace(spark, "passages"), min_words=50
        ),
        "doc_id",
        n_words=f"kept.n_words + {_REMOVED_LENGTH}",
        n_removed=_REMOVED_LENGTH,
        kept_sha256="sha2(kept.text, 256)",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents and score all of them."""
    docs_df = _read(spark, data_dir)
    model_dir = Workspace(spark, "model").path()
    model = language_model.train(docs_df.filter(f"NOT {_HELD_OUT}"), model_dir, order=3)
    return select_columns(
        language_model.score(docs_df, model),
        "doc_id",
        held_out=_HELD_OUT,
        n_tokens="n_tokens",
        n_known="n_known",
        train_tokens=f"{model.tokens}L",
        base_score="unigram_score",
        score="score",
        perplexity="perplexity",
    )
