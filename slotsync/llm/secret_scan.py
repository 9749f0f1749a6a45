"""Detect credentials and use ownership counts to distinguish live ones from copied examples.

A value shared by many unrelated owners comes from documentation or a template. A value that looks
generated and belongs to a single owner, in any number of repositories, is likely to be live.
Only native Spark expressions are used.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from slotsync.functions.sql import literal, literals
from slotsync.llm.corpus import (
    DOCUMENT_KEYS,
    TEXT_KEY,
    extend,
    let,
    materialize,
    repartition_if_small,
    join_document_results,
)
from slotsync.llm.spans import bytes_outside_spans, merge_spans
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.workspace import Workspace


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Capture group ``group`` must be at the end of the match, and is a candidate if it has at least
    ``shortest`` characters. ``hint`` is a cheap prefilter that every matching text satisfies.
    Candidates from ``certain`` rules are always reported; others only when classified as live.
    """

    name: str
    pattern: str
    group: int
    shortest: int
    hint: str
    certain: bool


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=6,
        hint="contains(text, '=') OR contains(text, ':')",
        certain=True,
    ),
    SecretRule(
        "access", r"AKIA[A-Z0-9]+", 0, 20, "contains(text, 'AKIA')", certain=True
    ),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24, "true", certain=True),
    SecretRule(
        "url",
        r"://[^\s:/@]+:([^\s/@]+)(?=@)",
        1,
        6,
        "contains(text, '://')",
        certain=False,
    ),
    SecretRule(
        "bearer",
        r"Bearer\x20+([\w+/.=~-]+)",
        1,
        20,
        "contains(text, 'Bearer')",
        certain=False,
    ),
    SecretRule(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_)[\w-]+",
        group=0,
        shortest=24,
        hint="contains(text, '_') OR contains(text, '-')",
        certain=False,
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.name for rule in SECRET_RULES if rule.certain)

# Substrings that indicate a placeholder rather than a real credential.
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "changeme",
    "placeholder",
    "your",
    "xxxx",
)
MIN_DISTINCT_CHARACTERS = 5


class CopyThresholds(NamedTuple):
    """Thresholds for classifying a value as widely copied.

    A value must reach the ``owners`` count, or reach ``repositories`` with more than one owner.
    """

    owners: int = 3
    repositories: int = 10


def find_secrets(
    docs: DataFrame,
    workspace: Workspace,
    owner: str = "source",
    repository: str = "doc_id",
    thresholds: CopyThresholds = CopyThresholds(),
) -> DataFrame:
    """Return one row per secret found in a document, omitting the secret's value.

    ``owner`` and ``repository`` are column names or SQL expressions over ``docs``. The result has
    ``doc_id``, ``text_key``, ``kind``, and the match's ``start`` and ``end`` in code points.
    Matches are leftmost and do not overlap within a kind; different kinds may overlap. The matched
    value is described by ``byte_start``, ``byte_end``, ``digest``, the corpus-wide ``owners`` and
    ``repositories`` counts, and ``verdict``: ``example`` if widely copied, ``placeholder`` if it
    does not look generated, otherwise ``live``.

    Null text, empty text and empty input produce no rows. A null owner or repository counts as one
    distinct value. Rows with the same id and text are treated as one document. Other columns are
    ignored.
    """
    candidates = materialize(_find_candidates(docs, owner, repository), workspace).rows
    ownership = candidates.select("digest", "owner", "repository").distinct()
    repos_per_owner = aggregate(ownership, ["digest", "owner"], repositories="count(1)")
    ownership_counts = aggregate(
        repos_per_owner, ["digest"], owners="count(1)", repositories="sum(repositories)"
    )
    classified = with_column_exprs(
        attach(
            candidates.drop("owner", "repository").distinct(),
            ownership_counts,
            ["digest"],
            "inner",
        ),
        verdict=f"""CASE
            WHEN owners >= {thresholds.owners}
              OR owners > 1 AND repositories >= {thresholds.repositories} THEN 'example'
            WHEN looks_generated THEN 'live' ELSE 'placeholder' END""",
    )
    findings = classified.filter(
        f"kind IN ({literals(HIGH_CONFIDENCE_KINDS)}) OR verdict = 'live'"
    )
    return findings.drop("looks_generated")


def with_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add a ``secrets`` array of ``(start, end, kind, verdict)``, sorted by start, then kind."""
    order_expr = f"array_position(array({literals(rule.name for rule in SECRET_RULES)}), kind) AS kind_order"
    secrets_expr = (
        f"sort_array(collect_list(struct(start, {order_expr}, end, kind, verdict)))"
    )
    joined = join_document_results(
        docs, aggregate(findings, DOCUMENT_KEYS, secrets=secrets_expr)
    )
    return extend(joined, secrets="coalesce(secrets, array())")


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous span covered by secret values with ``replacement``.

    All rows and columns are preserved, and null text stays null.
    """
    running_max_end = (
        "max(byte_end) OVER (PARTITION BY doc_id, text_key ORDER BY byte_start)"
    )
    spans = select_columns(
        findings, *DOCUMENT_KEYS, start="int(byte_start)", end=f"int({running_max_end})"
    )
    doc_spans = aggregate(
        spans, DOCUMENT_KEYS, spans="sort_array(collect_list(struct(start, end)))"
    )
    wrapped = select_columns(docs, "doc_id", "text", whole="struct(* EXCEPT (text))")
    joined = join_document_results(
        wrapped, with_column_exprs(doc_spans, spans=merge_spans("spans"))
    )
    redacted_expr = (
        f"array_join({bytes_outside_spans('spans', 'text')}, {literal(replacement)})"
    )
    redacted_docs = joined.selectExpr(
        "whole.*", f"if(spans IS NULL, text, {redacted_expr}) AS text"
    )
    return select_columns(redacted_docs, *docs.columns)


def _find_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return matches that meet the minimum length, with offsets from a running sum of lengths."""
    texts = repartition_if_small(
        select_columns(docs, "doc_id", "text", owner=owner, repository=repository)
    )
    matches_expr = f"inline(concat({', '.join(map(_extract_matches, SECRET_RULES))}))"
    keyed = with_column_exprs(texts, text_key=TEXT_KEY)
    matches = keyed.selectExpr(*DOCUMENT_KEYS, "owner", "repository", matches_expr)
    window_spec = (
        "OVER (PARTITION BY doc_id, text_key, owner, repository, kind ORDER BY number)"
    )
    with_offsets = with_column_exprs(
        matches.repartition(*DOCUMENT_KEYS).distinct(),
        end=f"sum(advance) {window_spec}",
        byte_end=f"sum(byte_advance) {window_spec}",
    )
    return select_columns(
        with_offsets.filter("length(value) >= shortest"),
        *DOCUMENT_KEYS,
        "owner",
        "repository",
        "kind",
        start="end - width",
        end="end",
        byte_start="byte_end - octet_length(value)",
        byte_end="byte_end",
        digest="sha2(value, 256)",
        looks_generated=f"""
            size(array_distinct(split(value, ''))) >= {MIN_DISTINCT_CHARACTERS}
            AND value RLIKE '[0-9]|[a-z][A-Z]'
            AND value NOT RLIKE '(?i){"|".join(PLACEHOLDER_WORDS)}'""",
    )


def _extract_matches(kind: SecretRule) -> str:
    """Build SQL for a rule's matches, each with its end offset relative to the previous end."""
    pattern = literal(kind.pattern)
    structs_expr = let(
        f"""transform(found, (value, i) -> named_struct(
            'kind', '{kind.name}', 'shortest', {kind.shortest}, 'number', i, 'value', value,
            'width', length(whole[i]),
            'advance', length(gaps[i]) + length(whole[i]),
            'byte_advance', octet_length(gaps[i]) + octet_length(whole[i])))""",
        gaps=f"split(text, {pattern})",
        whole=f"regexp_extract_all(text, {pattern}, 0)",
    )
    matches_expr = let(
        f"if(size(found) > 0, {structs_expr}, array())",
        found=f"regexp_extract_all(text, {pattern}, {kind.group})",
    )
    return f"if({kind.hint}, {matches_expr}, array())"
