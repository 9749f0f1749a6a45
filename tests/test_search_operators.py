"""Tests for interval, graph and similarity operators against brute-force implementations."""

import random
from datetime import timedelta
from itertools import combinations

import pytest

from slotsync.operators.bloom import BROADCAST_KEYS, BloomFilter
from slotsync.operators.graph import (
    find_terminal_nodes,
    connected_components,
    build_edges_by_shared_value,
)
from slotsync.operators.intervals import (
    coverage,
    forward_asof_join,
    find_overlapping_pairs,
)
from slotsync.operators.similarity import edit_distance_join
from tests.rows import at, make_df, values

BASE_TIME = at("1969-12-31 12:00")


def at_minute(offset):
    return None if offset is None else BASE_TIME + timedelta(minutes=offset)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def test_overlaps_of_any_length_are_found_once(spark):
    rng = random.Random(2)
    lengths = [-5, 0, 15, 30, 30, 60, 60, 61, 1920, 1921, 500_000, 2_000_000_000]
    starts = [15 * rng.randrange(400) for _ in range(200)]
    intervals = [
        (rng.choice("ab"), n, start, start + rng.choice(lengths))
        for n, start in enumerate(starts)
    ]
    df = make_df(
        spark,
        "k string, id int, start timestamp_ntz, stop timestamp_ntz",
        [
            (key, n, at_minute(start), at_minute(stop))
            for key, n, start, stop in [*intervals, ("a", -1, 0, None)]
        ],
    )
    pairs = values(
        find_overlapping_pairs(df, ["k"], "id", "start", "stop"),
        "earlier.id",
        "later.id",
    )
    assert sorted(map(sorted, pairs)) == [
        [left[1], right[1]]
        for left, right in combinations(intervals, 2)
        if left[0] == right[0] and max(left[2], right[2]) < min(left[3], right[3])
    ]


def test_coverage_counts_overlaps_once(spark):
    intervals = [(0, 30), (0, 30), (10, 20), (30, 40), (60, 70)]
    rows = [("a", at_minute(start), at_minute(stop)) for start, stop in intervals]
    df = make_df(spark, "k string, start timestamp_ntz, stop timestamp_ntz", rows)
    (stats,) = coverage(df, ["k"], "start", "stop").collect()
    assert (stats.intervals, stats.peak) == (5, 3)
    assert [length / 60e6 for length in (stats.summed, stats.covered, stats.span)] == [
        90,
        50,
        70,
    ]


def test_forward_asof_join_matches_next_event_within_tolerance(spark):
    rng = random.Random(3)

    def generate_rows(count):
        return [
            (rng.choice(["a", "b", None]), rng.choice([None, *range(650, 800)]), n)
            for n in range(count)
        ]

    def to_df(rows):
        return make_df(
            spark,
            "k string, t timestamp_ntz, id int",
            [(k, at_minute(t), n) for k, t, n in rows],
        )

    def find_next_id(key, time):
        candidates = [
            (t, n)
            for k, t, n in events
            if key and time and t and k == key and 0 < t - time <= 5
        ]
        return min(candidates)[1] if candidates else None

    probes = generate_rows(200)
    events = generate_rows(150)
    joined_df = forward_asof_join(
        to_df(probes), to_df(events), ["k"], "t", "t", timedelta(minutes=5), "next"
    )
    assert values(joined_df, "id", "next.id") == [
        (n, find_next_id(key, time)) for key, time, n in probes
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark, workspace):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, leaf) for leaf in range(400, 500))]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(130)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(
        make_df(spark, "node int, other int", edges), workspace
    )
    assert values(roots_df) == sorted(
        (n, min(component))
        for n, component in components.items()
        if n != min(component)
    )


def test_shared_value_edges_form_star_instead_of_clique(spark):
    rows = [(member, "case") for member in range(100)] + [(200, None), (201, None)]
    edges_df = build_edges_by_shared_value(
        make_df(spark, "member int, shared string", rows), "member", "shared"
    )
    assert values(edges_df) == [(member, 0) for member in range(1, 100)]


@pytest.mark.parametrize("length", [1, 2, 4, 37])
def test_find_terminal_nodes_traverses_entire_chain(spark, workspace, length):
    edges = [(node, node + 1, f"label {node + 1}") for node in range(length)]
    terminals_df = find_terminal_nodes(
        make_df(spark, "node int, successor int, label string", edges), workspace
    )
    assert values(terminals_df, "node", "last", "label", "hops") == [
        (node, length, f"label {length}", length - node) for node in range(length)
    ]


def test_find_terminal_nodes_raises_on_cycle(spark, workspace):
    with pytest.raises(ValueError, match="cycle"):
        find_terminal_nodes(
            make_df(spark, "node int, successor int", [(1, 2), (2, 1)]), workspace
        )


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_edit_distance_join_finds_all_matches_within_limit(spark, limit):
    rng = random.Random(limit)
    left_texts, right_texts = (
        {"".join(rng.choices("abñ😀", k=rng.randrange(11))) for _ in range(120)}
        for _ in range(2)
    )
    matches_df = edit_distance_join(
        make_df(spark, "a string", zip(left_texts)),
        make_df(spark, "b string", zip(right_texts)),
        "a",
        "b",
        limit,
    )
    distances = ((a, b, edit_distance(a, b)) for a in left_texts for b in right_texts)
    assert set(values(matches_df)) == {
        match for match in distances if match[2] <= limit
    }


@pytest.mark.parametrize(
    ("capacity", "mistakes"), [(20_000, 500), (40_000, 100), (BROADCAST_KEYS + 1, 100)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, capacity, mistakes
):
    bloom_filter = BloomFilter.of(spark.range(20_000), "id", capacity)
    positives_df = bloom_filter.probe(spark.range(120_000), "id", "present").filter(
        "present"
    )
    assert positives_df.filter("id < 20000").count() == 20_000
    assert positives_df.filter("id >= 20000").count() < mistakes


def test_bloom_filter_at_capacity_uses_about_two_bytes_per_key(spark):
    pages = BloomFilter.of(spark.range(20_000), "id", 20_000).pages.collect()
    assert sum(8 * (1 + len(words)) for _, words in pages) < 2.1 * 20_000
