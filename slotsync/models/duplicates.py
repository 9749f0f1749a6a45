"""Entity resolution for patients registered under more than one patient id."""

from itertools import combinations, product

from pyspark.sql import DataFrame

from slotsync.functions.cells import patient_number, plain_id
from slotsync.functions.sql import literals
from slotsync.functions.text import remove_stray_accents
from slotsync.operators.columns import (
    aggregate,
    break_codegen_stage,
    with_column_exprs,
    select_columns,
)
from slotsync.operators.graph import connected_components
from slotsync.operators.joins import attach, look_up
from slotsync.operators.similarity import single_deletion_variants
from slotsync.workspace import Workspace

# Match weight of each attribute shared by two registrations with similar names. Many unrelated
# patients share an insurer or provider. Ids issued close together are only supporting evidence.
EVIDENCE_WEIGHTS = {"case": 5, "insurer": 2, "provider": 2, "nearby_ids": 1}
MATCH_THRESHOLD = 4
STRONG_MATCH_THRESHOLD = 5

NEARBY_ID_RANGE = 5

# Relatives match on everything but the given name, and short names often differ by one letter.
MIN_FUZZY_GIVEN_NAME_LENGTH = 5

_DETAIL_COLUMNS = ("patient_id", "patient_full_name", "patient_case_id", "provider")


def find_duplicate_registrations(
    records: DataFrame, patient_insurers: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one row per id and name that likely belongs to a person with multiple ids.

    Two registrations match if their names agree, in either order, with at most one typo in the
    surname, and their evidence score reaches ``MATCH_THRESHOLD``. If it reaches
    ``STRONG_MATCH_THRESHOLD``, the typo may be in the given name instead.

    Matches are clustered into one connected component per person, identified by its smallest
    registration as ``person_id`` and ``person_name``. ``matched_on`` lists the evidence types for
    each registration.
    """
    resolved_df = _resolve_entities(
        _build_registrations(records, patient_insurers), workspace
    )
    id_counts_df = aggregate(
        resolved_df, ["root"], patient_ids="count(DISTINCT node.patient_id)"
    )
    return select_columns(
        attach(resolved_df, id_counts_df.filter("patient_ids > 1"), ["root"], "inner"),
        person_id="root.patient_id",
        person_name="root.name",
        patient_id="node.patient_id",
        name="node.name",
        matched_on="matched_on",
        patient_ids="patient_ids",
    )


def find_returning_signups(
    signups: DataFrame,
    records: DataFrame,
    patient_insurers: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return front-desk signups that match an existing patient with a different id.

    Matching follows ``find_duplicate_registrations``, using the payer given at signup as the
    insurer. ``known_id`` and ``known_name`` identify the person's smallest existing registration.
    """
    existing_df = workspace.save(_build_registrations(records, patient_insurers)).rows
    incoming_df = _normalize_registrations(
        with_column_exprs(signups, insurer="patient_case_name"), "signup_seq"
    )
    resolved_df = _resolve_entities(
        existing_df.unionByName(incoming_df.drop("signup_seq")), workspace
    )
    canonical_df = aggregate(
        resolved_df.join(existing_df, "node", "left_semi"), ["root"], known="min(node)"
    )
    matched_df = attach(
        attach(incoming_df, resolved_df, ["node"], "inner"),
        canonical_df,
        ["root"],
        "inner",
    )
    return select_columns(
        matched_df.filter("known.patient_id <> node.patient_id"),
        "signup_seq",
        patient_id="node.patient_id",
        name="node.name",
        known_id="known.patient_id",
        known_name="known.name",
        matched_on="matched_on",
    )


def _build_registrations(records: DataFrame, patient_insurers: DataFrame) -> DataFrame:
    details_df = select_columns(records, *_DETAIL_COLUMNS).distinct()
    join_key_expr = patient_number(plain_id("patient_id"))
    return _normalize_registrations(
        look_up(details_df, patient_insurers, join_key_expr, "insurer")
    )


def _normalize_registrations(
    details_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Normalize each registration to a ``node`` and its evidence, nulling blanks and placeholders.

    The node includes the name so that an id shared by walk-ins cannot link unrelated patients.
    """

    def normalize_text(expr: str) -> str:
        cleaned_expr = rf"regexp_replace(lower({remove_stray_accents(expr)}), r'[^\pL\pM\pN]+', ' ')"
        return (
            rf"nullif(regexp_replace({cleaned_expr}, r'\A ?none ?\z|\A | \z', ''), '')"
        )

    reordered_name_expr = (
        r"regexp_replace(patient_full_name, r'\A([^,]+),([^,]+)\z', '$2 $1')"
    )
    normalized_df = select_columns(
        details_df,
        *passthrough_cols,
        node=f"struct({plain_id('patient_id')} AS patient_id, {normalize_text(reordered_name_expr)} AS name)",
        case=f"nullif({plain_id('patient_case_id')}, 'None')",
        insurer=normalize_text("insurer"),
        provider=normalize_text("provider"),
    )
    return break_codegen_stage(normalized_df).filter(
        "node.patient_id <> 'None' AND node.name IS NOT NULL"
    )


def _resolve_entities(registrations: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each matched ``node`` with its component ``root`` and ``matched_on`` evidence."""
    edges_df = _match_within_blocks(_build_blocking_keys(registrations), workspace)
    matched_on_expr = (
        "array_join(sort_array(array_distinct(flatten(collect_set(evidence)))), ',')"
    )
    matched_df = aggregate(edges_df, ["node"], matched_on=matched_on_expr)
    clustered_df = matched_df.join(
        connected_components(edges_df, workspace), "node", "left"
    )
    return with_column_exprs(clustered_df, root="coalesce(root, node)")


def _minimal_evidence_sets(threshold: int) -> list[tuple[str, ...]]:
    """Return the evidence sets that reach the threshold and have no proper subset that does."""
    evidence_sets = (
        fields
        for size in range(len(EVIDENCE_WEIGHTS))
        for fields in combinations(EVIDENCE_WEIGHTS, size + 1)
    )
    return [
        fields
        for fields in evidence_sets
        if 0
        <= sum(map(EVIDENCE_WEIGHTS.get, fields)) - threshold
        < min(map(EVIDENCE_WEIGHTS.get, fields))
    ]


def _build_blocking_keys(registrations: DataFrame) -> DataFrame:
    """Assign each registration one ``block`` key per sufficient evidence set and name part.

    The name part in the key must match exactly. The other part is returned as ``loose``, and
    ``may_slip`` indicates whether it can be fuzzy matched.
    """
    numeric_id_expr = f"try_cast({patient_number('node.patient_id')} AS decimal(18, 0))"
    # Bucket ids at two offsets so that nearby ids share at least one bucket.
    bucket_exprs = [
        f"({numeric_id_expr} + {offset}) DIV {2 * NEARBY_ID_RANGE}"
        for offset in (0, NEARBY_ID_RANGE)
    ]
    exprs_by_field = {field: [f"`{field}`"] for field in EVIDENCE_WEIGHTS} | {
        "nearby_ids": bucket_exprs
    }
    blocking_rules = [
        (fields, key_exprs)
        for fields in dict.fromkeys(
            _minimal_evidence_sets(MATCH_THRESHOLD)
            + _minimal_evidence_sets(STRONG_MATCH_THRESHOLD)
        )
        for key_exprs in product(*map(exprs_by_field.get, fields))
    ]
    stack_args = ", ".join(
        f"""array({literals(fields)}), {sum(map(EVIDENCE_WEIGHTS.get, fields)) >= STRONG_MATCH_THRESHOLD},
        concat({rule_index}, '|', {", '|', ".join(key_exprs)})"""
        for rule_index, (fields, key_exprs) in enumerate(blocking_rules)
    )
    evidence_df = registrations.selectExpr(
        "node",
        "substring_index(node.name, ' ', 1) AS given",
        "regexp_extract(node.name, ' (.*)', 1) AS surname",
        f"stack({len(blocking_rules)}, {stack_args}) AS (evidence, strong, common)",
    ).filter("common IS NOT NULL")
    name_parts_df = evidence_df.selectExpr(
        "*",
        f"""stack(2, given, surname, true,
            surname, given, strong AND length(given) >= {MIN_FUZZY_GIVEN_NAME_LENGTH})
        AS (fixed, loose, may_slip)""",
    )
    return select_columns(
        name_parts_df,
        "node",
        "evidence",
        "loose",
        "may_slip",
        block=_digest("common", "fixed"),
    )


def _match_within_blocks(
    blocking_keys_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Link each registration to the smallest one in its block with a near-identical name.

    Such names share a match key, which avoids pairwise comparisons. Most blocks contain a single
    registration and are filtered out before name variants are generated.
    """
    blocking_keys_df = workspace.save(blocking_keys_df.distinct()).rows
    block_sizes_df = aggregate(blocking_keys_df, ["block"], members="count(1)")
    candidates_df = attach(
        blocking_keys_df, block_sizes_df.filter("members > 1"), ["block"], "left_semi"
    )
    variants_expr = (
        f"explode(if(may_slip, {single_deletion_variants('loose')}, array(loose)))"
    )
    variants_df = with_column_exprs(candidates_df, spelling=variants_expr)
    match_keys_df = workspace.save(
        select_columns(
            variants_df, "node", "evidence", key=_digest("block", "spelling")
        )
    ).rows

    representatives_df = aggregate(
        match_keys_df, ["key"], other="min(node)", last="max(node)"
    ).filter("other <> last")
    edges_df = attach(match_keys_df, representatives_df, ["key"], "inner")
    return workspace.save(
        select_columns(edges_df, "node", "other", "evidence").distinct()
    ).rows


def _digest(*exprs: str) -> str:
    return f"unhex(md5(to_json(struct({', '.join(exprs)}))))"
