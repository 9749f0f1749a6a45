"""SQL expressions over sorted arrays of zero-based, end-exclusive ``(start, end)`` spans."""

from slotsync.llm.corpus import let

EMPTY_SPANS = "cast(array() AS array<struct<start: int, end: int>>)"


def merge_spans(spans: str) -> str:
    """Build SQL to merge overlapping or adjacent spans. Starts and ends must both be ascending."""
    return let(
        """zip_with(
            filter(parts, (part, i) -> i = 0 OR part.start > parts[i - 1].end),
            filter(parts, (part, i) -> i = size(parts) - 1 OR part.end < parts[i + 1].start),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))""",
        parts=spans,
    )


def slices_outside_spans(spans: str, value: str, slice_fn: str, length_fn: str) -> str:
    """Build SQL for the array of slices of ``value`` before, between and after disjoint spans.

    ``slice_fn`` and ``length_fn`` name the SQL functions that slice the value and get its length.
    """
    return let(
        f"""zip_with(
            concat(array(0), {spans}.end),
            concat({spans}.start, array({length_fn}(whole))),
            (head, tail) -> {slice_fn}(whole, head + 1, tail - head))""",
        whole=value,
    )


def bytes_outside_spans(spans: str, text: str) -> str:
    """Apply ``slices_outside_spans`` to UTF-8 byte spans. Slices may start or end mid-character."""
    slices = slices_outside_spans(spans, f"binary({text})", "substring", "length")
    return f"cast({slices} AS array<string>)"
