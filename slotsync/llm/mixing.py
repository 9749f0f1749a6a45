"""Mix data sources to target weights, with a cap on the number of epochs per source.

Sizes are word counts. All logic uses native Spark expressions. The plan has one row per source and
one per exception to its sampling threshold, so applying it does not shuffle text as long as both
tables are small enough to broadcast.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from slotsync.llm.corpus import materialize, repartition_if_small, words
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.workspace import Workspace

STRATUM_BITS = 12

# Null-safe join key for the source column.
_SOURCE_KEY = "coalesce(concat('=', source), '')"

# A sampling unit is a group of rows with the same sampling hash (``draw``). A move adds a unit to
# the sample if its source's ``gap`` is positive, and removes it if the gap is negative.
_MOVABLE = "drawn = (gap < 0)"


class MixPlan(NamedTuple):
    """A sampling plan: each document's size and sampling hash, and each source's quota.

    Documents whose hash (``draw``) is below the quota's ``drawn_below`` threshold are sampled one
    extra time. ``exceptions`` lists the hashes for which that decision is inverted.
    """

    sizes: DataFrame
    quotas: DataFrame
    exceptions: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, words ``taken`` and ``repeats``."""
        report_df = with_column_exprs(
            self._with_repeats(self.sizes), taken="size * repeats"
        )
        return report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
        )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Return each document as many times as the plan specifies, preserving all columns."""
        keyed_df = select_columns(
            docs_df,
            whole="struct(*)",
            source_key=_SOURCE_KEY,
            draw=_sampling_hash(self.seed),
        )
        exploded_df = select_columns(
            self._with_repeats(keyed_df),
            "whole",
            copy="explode(array_repeat(0, repeats))",
        )
        return exploded_df.select("whole.*")

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        joined_df = _join_on_source(
            _join_on_source(df, self.quotas), self.exceptions, "draw", how="left"
        )
        is_sampled = "coalesce(drawn, draw < drawn_below)"
        return with_column_exprs(
            joined_df, repeats=f"int(epochs) + if({is_sampled}, 1, 0)"
        )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    workspace: Workspace,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count from ``(source, weight)`` rows.

    Every document is included once per full epoch in its source's target. The remainder is filled
    with whole documents in a seeded random order, so results are reproducible. In the final plan,
    adding or removing any one document would not bring its source closer to the target. If the
    budget exceeds the combined caps, every weighted source stops at its cap.

    A null source is treated as a separate source. Sources with no positive weight or no words are
    not sampled, and duplicate weight rows are summed. Null or empty text has size 0. Rows with the
    same id and text are each counted but sampled together. Other columns are ignored, and empty
    input yields an empty mix.
    """
    word_counts_df = select_columns(
        repartition_if_small(docs_df.select("doc_id", "source", "text")),
        "doc_id",
        "source",
        source_key=_SOURCE_KEY,
        size=f"bigint(size({words()}))",
        draw=_sampling_hash(seed),
    )
    sizes_df, totals = materialize(
        word_counts_df, workspace, size="coalesce(sum(size), 0)"
    )
    keyed_weights_df = select_columns(weights_df, "weight", source_key=_SOURCE_KEY)
    weighted_df = attach(
        aggregate(sizes_df, ["source_key"], source_size="sum(size)"),
        aggregate(keyed_weights_df, ["source_key"], weight="sum(double(weight))"),
        ["source_key"],
    )
    sources_df = materialize(
        with_column_exprs(weighted_df, weight="greatest(weight, 0D)"), workspace
    ).rows
    targets_df = allocate_capped_targets(sources_df, share * totals["size"], max_epochs)
    return MixPlan(sizes_df, *_compute_quotas(sizes_df, targets_df, workspace), seed)


def allocate_capped_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column that allocates the budget by ``weight``, up to each source's cap.

    Uses water-filling: the words per unit of weight increase until no additional source hits its
    cap of ``max_epochs`` times ``source_size``. Each iteration is one aggregation over the sources.
    """
    cap_expr = f"{max_epochs} * double(source_size)"
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = f"{cap_expr} < double('{words_per_weight}') * weight"
        stats = aggregate(
            sources_df,
            [],
            clamped=f"count_if({is_capped})",
            spent=f"sum(if({is_capped}, {cap_expr}, 0))",
            open_weight=f"sum(if({is_capped}, 0, weight))",
        ).first()
        if stats.clamped == prev_capped_count or not stats.open_weight:
            return with_column_exprs(
                sources_df,
                target=f"least({cap_expr}, double('{words_per_weight}') * weight)",
            )
        words_per_weight = max(
            words_per_weight, (budget - stats.spent) / stats.open_weight
        )
        prev_capped_count = stats.clamped


def _sampling_hash(seed: int) -> str:
    return f"xxhash64({seed}L, doc_id, text)"


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    return attach(df, broadcast_if_small(lookup_df), ["source_key", *extra_keys], how)


def _compute_quotas(
    sizes_df: DataFrame, targets_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Compute each source's full ``epochs``, ``drawn_below`` threshold and threshold exceptions.

    Each pass over the units applies a bulk move and then the best single move, until no move helps.
    Every bulk move leaves a smaller gap than the previous one, which guarantees termination.
    """
    target_expr = "bigint(round(target))"
    epoch_size_expr = "greatest(source_size, 1)"
    epochs_df = with_column_exprs(
        targets_df,
        epochs=f"{target_expr} div {epoch_size_expr}",
        gap=f"{target_expr} % {epoch_size_expr}",
    )
    remainders_df = select_columns(
        epochs_df.filter("gap > 0"), "source_key", "gap", largest="gap", drawn="false"
    )
    unit_sizes_df = aggregate(
        sizes_df.filter("size > 0"), ["source_key", "draw"], size="sum(size)"
    )
    units_df = materialize(
        _join_on_source(unit_sizes_df, remainders_df), workspace
    ).rows

    units_df, cutoffs_df = _apply_bulk_moves(units_df, workspace)
    units_df = _apply_best_moves(units_df, workspace)
    while not _find_best_moves(units_df).isEmpty():
        units_df, _ = _apply_bulk_moves(units_df, workspace)
        units_df = _apply_best_moves(units_df, workspace)

    thresholds_df = select_columns(cutoffs_df, "source_key", drawn_below="cut")
    quotas_df = _join_on_source(
        epochs_df.drop("weight", "gap"), thresholds_df, how="left"
    )
    joined_df = _join_on_source(units_df, thresholds_df, how="left")
    exceptions_df = joined_df.filter("drawn <> coalesce(draw < drawn_below, false)")
    return (
        materialize(quotas_df, workspace).rows,
        materialize(
            exceptions_df.select("source_key", "draw", "drawn"), workspace
        ).rows,
    )


def _apply_bulk_moves(
    units_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Move units that fit the gap in hash order until it is filled; return the units and cutoffs.

    The unit at the cutoff moves if at least half of it fits. The cutoff is located first across
    strata and then within one stratum, so no task has to sort an entire source.
    """
    is_eligible = f"{_MOVABLE} AND size <= least(abs(gap), largest)"
    positioned_df = with_column_exprs(
        units_df, position="if(gap < 0, ~draw, draw)", fits=is_eligible
    )
    stratified_df = with_column_exprs(
        positioned_df.filter("fits"),
        stratum=f"shiftright(position, {64 - STRATUM_BITS})",
    )
    boundary_strata_df = _find_first_overflow(
        with_column_exprs(stratified_df, room="abs(gap)"), "stratum"
    ).drop("size")
    boundary_units_df = _join_on_source(
        stratified_df, materialize(boundary_strata_df, workspace).rows, "stratum"
    )
    cutoff_units_df = with_column_exprs(
        _find_first_overflow(boundary_units_df, "position"),
        cut_moves="2 * room >= size",
    )
    remainder_expr = "room - if(cut_moves, size, 0)"
    cutoffs_df = materialize(
        select_columns(
            cutoff_units_df,
            "source_key",
            "cut_moves",
            cut="position",
            rest=remainder_expr,
        ),
        workspace,
    ).rows
    updated_df = with_column_exprs(
        _join_on_source(positioned_df, cutoffs_df, how="left"),
        drawn="drawn <> (fits AND (position < cut OR position = cut AND cut_moves))",
        gap="coalesce(if(gap < 0, -rest, rest), gap)",
    )
    return updated_df.select(*units_df.columns), cutoffs_df


def _find_first_overflow(df: DataFrame, position_col: str) -> DataFrame:
    """Find the first position in each source where the cumulative size exceeds ``room``.

    Falls back to the last position. The returned ``room`` is the capacity left before the position.
    """
    sizes_df = aggregate(df, ["source_key", "room", position_col], size="sum(size)")
    window_clause = f"OVER (PARTITION BY source_key ORDER BY {position_col})"
    cumulative_df = with_column_exprs(
        sizes_df,
        room=f"room + size - sum(size) {window_clause}",
        following=f"lead(size) {window_clause}",
    )
    return cumulative_df.filter(
        "room >= 0 AND (room < size OR following IS NULL)"
    ).drop("following")


def _find_best_moves(units_df: DataFrame) -> DataFrame:
    """Find each source's movable unit closest in size to the gap, if moving it is an improvement.

    Extra overshoot is allowed up to ``spare``, the amount the next bulk move can undo: the total
    size of units in the opposite sampling state that are no larger than the gap.
    """
    candidates_df = aggregate(
        units_df.filter("gap <> 0"),
        ["source_key", "gap"],
        best=f"min(if({_MOVABLE}, struct(abs(size - abs(gap)) AS miss, draw, size), NULL))",
        spare=f"sum(if({_MOVABLE} OR size > abs(gap), 0, size))",
    )
    return candidates_df.filter("best.size < 2 * abs(gap) + spare").select(
        "source_key", "best"
    )


def _apply_best_moves(units_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Apply each source's best move. The previous gap caps the unit size of the next bulk move."""
    updated_df = with_column_exprs(
        _join_on_source(
            units_df,
            materialize(_find_best_moves(units_df), workspace).rows,
            how="left",
        ),
        drawn="drawn <> (draw <=> best.draw)",
        gap="gap - coalesce(if(gap < 0, -best.size, best.size), 0)",
        largest="abs(gap)",
    )
    return materialize(updated_df.select(*units_df.columns), workspace).rows
