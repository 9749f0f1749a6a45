"""Fuzzy string matching without a cross join."""

from pyspark.sql import DataFrame

from slotsync.functions.sql import quoted
from slotsync.operators.columns import with_column_exprs

_SEGMENT_JOIN_KEYS = ["_length", "_piece", "_content"]


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_distance: int
) -> DataFrame:
    """Join rows whose strings are at most ``max_distance`` edits apart, adding the ``distance``.

    Each right string is split into ``max_distance + 1`` segments. Any match leaves at least one
    segment unchanged and near its original position, so an equi-join on segments generates
    candidates with no false negatives (Li, Deng, Wang and Feng, "Pass-Join", 2011). A pair appears
    once per shared segment.
    """
    left_text = quoted(left_col)
    right_text = quoted(right_col)
    segment_index = f"explode(sequence(0, {max_distance}))"
    segment_start = f"(_piece * _length DIV {max_distance + 1})"
    segment_length = (
        f"((_piece + 1) * _length DIV {max_distance + 1} - {segment_start})"
    )

    segments = with_column_exprs(
        right, _length=f"length({right_text})", _piece=segment_index
    )
    segments = with_column_exprs(
        segments,
        _content=f"substring({right_text}, {segment_start} + 1, {segment_length})",
    )

    lengths_expr = f"sequence(greatest(length({left_text}) - {max_distance}, 0), length({left_text}) + {max_distance})"
    probes = with_column_exprs(
        with_column_exprs(left, _length=f"explode({lengths_expr})"),
        _piece=segment_index,
    )
    # Bound the shift: at least one unchanged segment has no more edits than segments on each side.
    probes = with_column_exprs(
        probes, _shift="explode(sequence(-_piece, _piece))"
    ).filter(
        f"""abs(length({left_text}) - _length - _shift) <= {max_distance} - _piece
        AND {segment_start} + _shift BETWEEN 0 AND length({left_text}) - {segment_length}"""
    )
    probes = with_column_exprs(
        probes,
        _content=f"substring({left_text}, {segment_start} + _shift + 1, {segment_length})",
    )

    candidates = probes.join(segments, _SEGMENT_JOIN_KEYS).drop(
        *_SEGMENT_JOIN_KEYS, "_shift"
    )
    scored = with_column_exprs(
        candidates, distance=f"levenshtein({left_text}, {right_text}, {max_distance})"
    )
    return scored.filter("distance >= 0")


def single_deletion_variants(text: str) -> str:
    """Build an array expression containing the string and all its single-character deletions.

    Strings that differ by one deletion, insertion, substitution or adjacent transposition share
    at least one variant.
    """
    deletion_lambda = f"at -> concat(left({text}, at - 1), substring({text}, at + 1))"
    return f"array_distinct(transform(sequence(0, length({text})), {deletion_lambda}))"
