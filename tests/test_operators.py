"""Test the operators on skewed input against built-in windows, joins or brute-force results."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first, ntile, row_number

from caretally.operators.components import connected_components
from caretally.operators.dedup import (
    deduplicate,
    most_frequent_per_key,
    find_rows_with_duplicate_keys,
    find_dropped_duplicates,
)
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable, join_aggregates, salted_join
from caretally.operators.quantiles import quantiles
from caretally.operators.ranking import (
    with_row_number,
    with_running_total,
    ntile_from_rank,
)
from caretally.operators.similarity import find_nearest_texts
from tests.support import (
    assert_same_rows,
    collect_by_key,
    edit_distance,
    make_dataframe,
    rows_moved,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return groups of 1 to 9 rows, a null key and a hot key, with many tied and null values."""
    rng = random.Random(1)
    groups = (
        ["hot"] * 150
        + [None] * 20
        + [str(size) for size in range(10) for _ in range(size)]
    )
    values = [None, None, "1.00", "1.01", "-3.5", "7", "250.75"]
    rows = [(key, group, rng.choice(values)) for key, group in enumerate(groups)]
    return make_dataframe(
        spark, "key int, team string, value decimal(9,2)", rng.sample(rows, len(rows))
    )


def test_row_number_and_ntile_match_window_functions(skewed, either_size):
    order = [desc_nulls_first("value"), asc("key")]
    window = Window.partitionBy("team").orderBy(*order)
    ranked_df = with_row_number(skewed, ["team"], order, "rank", size="size")
    window_columns = [
        row_number().over(window),
        *[ntile(n).over(window) for n in (1, 4, 7)],
    ]
    assert_same_rows(
        collect_rows(
            ranked_df,
            "key",
            "rank",
            *[ntile_from_rank("rank", "size", n) for n in (1, 4, 7)],
        ),
        collect_rows(skewed, "key", *window_columns),
    )


def test_running_total_over_all_rows(skewed, either_size):
    totals_df = with_running_total(
        skewed, [], ascending("key"), col("key"), "so_far", "total"
    )
    keys = range(skewed.count())
    expected = {key: (key * (key + 1) // 2, sum(keys)) for key in keys}
    assert collect_by_key(totals_df, "key", "so_far", "total") == expected


def test_quantiles_interpolate_exactly(skewed, either_size):
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "greatest": 1}
    values_by_team = {}
    for _, team, value in collect_rows(
        skewed.filter("value is not null").orderBy("value")
    ):
        values_by_team.setdefault(team, []).append(Fraction(value))

    def compute_quantile(sorted_values, probability):
        index, weight = divmod(Fraction(str(probability)) * (len(sorted_values) - 1), 1)
        return sorted_values[index] * (1 - weight) + (
            sorted_values[index + 1] * weight if weight else 0
        )

    expected = {
        t: tuple(compute_quantile(v, p) for p in probabilities.values())
        for t, v in values_by_team.items()
    }
    assert (
        collect_by_key(
            quantiles(skewed, ["team"], "value", probabilities), "team", *probabilities
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_joins_match_builtin_join(spark, skewed, how, either_size):
    labels = make_dataframe(
        spark, "team string, label string", [("hot", "H"), ("3", None), (None, "N")]
    )
    expected = collect_rows(skewed.join(labels, "team", how))
    assert_same_rows(collect_rows(salted_join(skewed, labels, ["team"], how)), expected)
    assert_same_rows(
        collect_rows(LookupTable(labels, ["team"]).join(skewed, how)), expected
    )


def test_lookup_fills_only_nulls(spark, skewed, either_size):
    defaults_df = make_dataframe(
        spark, "team string, usual decimal(9,2)", [("hot", "9"), (None, "8")]
    )
    expected = [
        (key, team, Decimal(9) if value is None and team == "hot" else value)
        for key, team, value in collect_rows(skewed)
    ]
    assert_same_rows(
        collect_rows(LookupTable(defaults_df, ["team"]).fill(skewed, "value", "usual")),
        expected,
    )


def test_join_aggregates_is_null_safe(spark):
    left = make_dataframe(spark, "team string, a int", [(None, 1), ("", 2), ("x", 3)])
    right = make_dataframe(spark, "team string, b int", [(None, 10), ("x", 30)])
    expected = [(None, 1, 10), ("", 2, None), ("x", 3, 30)]
    assert_same_rows(collect_rows(join_aggregates(left, right, ["team"])), expected)


def test_deduplicated_and_dropped_rows_reconstruct_input(skewed):
    input_df = skewed.drop("key")
    order = ascending("value")
    deduplicated_rows = collect_rows(deduplicate(input_df, ["team"], order))
    assert_same_rows(
        deduplicated_rows, collect_rows(input_df.groupBy("team").agg(F.min("value")))
    )
    assert_same_rows(
        deduplicated_rows
        + collect_rows(find_dropped_duplicates(input_df, ["team"], order)),
        collect_rows(input_df),
    )


def test_duplicate_key_rows_exclude_unique_and_null_keys(skewed):
    sizes = set(
        collect_rows(
            find_rows_with_duplicate_keys(skewed, ["team"], "size"), "team", "size"
        )
    )
    assert sizes == {("hot", 150), *[(str(size), size) for size in range(2, 10)]}


def test_most_frequent_counts_nulls_but_prefers_non_null_on_ties(spark):
    rows = [("a", None), ("a", None), ("a", "1"), ("b", None), ("b", "9"), ("b", "10")]
    modes_df = most_frequent_per_key(
        make_dataframe(spark, "k string, v string", rows), "k", "v", "votes"
    )
    assert collect_by_key(modes_df, "k", "v", "votes") == {
        "a": (None, 2),
        "b": ("10", 1),
    }


def test_connected_components_on_long_chain_star_and_random_edges(spark, either_size):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(350, leaf) for leaf in range(300, 400)]]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)

    edges_df = make_dataframe(
        spark, "a int, b int", [*edges, *edges[:9], (700, None), (None, None)]
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        collect_by_key(connected_components(edges_df, "a", "b"), "node", "root")
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "letters"), [(0, "ab"), (1, "abÁÉ😀 "), (2, "abÁÉ😀 "), (2, "a\0")]
)
def test_nearest_texts_match_brute_force(spark, max_distance, letters, either_size):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *letters])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices(letters, k=size)) for size in [*range(14), 21, 33, 90]
    ]
    base_texts += [
        "".join(rng.choices(letters, k=3)) + " (see the standard note)"
        for _ in range(20)
    ]
    probes = {apply_random_edits(text) for text in base_texts * 6}
    candidates = [apply_random_edits(text) for text in base_texts * 2]

    def find_nearest(probe):
        return min(
            (edit_distance(probe, candidate), index)
            for index, candidate in enumerate(candidates)
            if index == 0 or abs(len(probe) - len(candidate)) <= max_distance
        )

    expected = {
        probe: best_match
        for probe in probes
        if (best_match := find_nearest(probe))[0] <= max_distance
    }
    matches = find_nearest_texts(
        make_dataframe(spark, "probe string", zip([*probes, None])),
        make_dataframe(
            spark, "place int, candidate string", enumerate([*candidates, None])
        ),
        max_distance,
        ascending("place"),
    )
    assert {distance for distance, _ in expected.values()} == set(
        range(max_distance + 1)
    )
    assert collect_by_key(matches, "probe", "distance", "place") == expected


@pytest.mark.parametrize(
    ("probe", "candidate"),
    [("abab", "ababab"), ("", "xy"), ("xabc", "abcx"), ("aaa", "aa")],
)
def test_single_pair_matches_using_only_its_own_branch_points(spark, probe, candidate):
    pair = make_dataframe(spark, "probe string, candidate string", [(probe, candidate)])
    matches = find_nearest_texts(
        pair.select("probe"), pair.select("candidate"), 2, ascending("candidate")
    )
    assert collect_rows(matches) == [
        (probe, edit_distance(probe, candidate), candidate)
    ]


def test_patterns_absent_from_probes_are_not_shuffled(spark):
    rng = random.Random(5)
    texts = sorted({"".join(rng.choices("abcd", k=12)) for _ in range(600)})
    probes = [text + "x" for text in texts[::20]]
    with rows_moved(spark) as row_metrics:
        matches = find_nearest_texts(
            make_dataframe(spark, "probe string", zip([*probes, *texts[1::20]])),
            make_dataframe(spark, "candidate string", zip(texts)),
            2,
            ascending("candidate"),
        )
        distances = collect_by_key(matches, "probe", "distance")
    assert distances == dict.fromkeys(probes, 1) | dict.fromkeys(texts[1::20], 0)
    # Finding branch points needs one row per character and direction, far fewer than the
    # number of patterns per text.
    assert row_metrics["largest_shuffle"] < 30 * len(texts)
