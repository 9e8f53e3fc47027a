"""Exact nearest-neighbour string matching up to edit distance 2, without pairwise comparison.

A pattern is a string with up to two wildcards, each matching zero or one character. Two strings are
within k edits if and only if they share a pattern with k wildcards. Candidates with the same
pattern are therefore interchangeable for a probe, and only the preferred one needs to be kept.

Wildcards are not needed at every position. The first can go at the first mismatch between two
strings and the second at the last. These positions are branch points, where strings with a common
prefix or suffix diverge. A string has few branch points regardless of its length, and none inside
a segment that many strings share.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    reverse,
    right,
    split,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.cluster import write_scratch_table, get_shuffle_partitions
from caretally.operators.dedup import deduplicate
from caretally.operators.frames import ascending
from caretally.operators.joins import salted_join
from caretally.operators.key_filter import split_by_possible_match
from caretally.operators.ranking import with_row_number

# Each shape is (wildcard count, characters matched by the first, characters matched by the second).
_PATTERN_SHAPES = [
    (0, 0, 0),
    (1, 0, 0),
    (1, 1, 0),
    (2, 0, 0),
    (2, 0, 1),
    (2, 1, 0),
    (2, 1, 1),
]

_PATTERN_KEY = ["distance", "digest", "reverse_digest"]


def find_nearest_texts(
    probes: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    tiebreak_order: list[Column],
) -> DataFrame:
    """Return each ``probe`` with the row of its nearest ``candidate`` and their edit ``distance``.

    ``probe`` and ``candidate`` are the inputs' string columns; probes must be distinct. An edit
    inserts, deletes or substitutes one code point. Ties go to the first candidate in
    ``tiebreak_order``. Probes with no candidate within ``max_distance`` are omitted.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    # Candidates are numbered from 1 in tiebreak order, and probes get ids <= 0.
    candidates = write_scratch_table(
        with_row_number(candidates, [], tiebreak_order, "id")
    )
    probes = write_scratch_table(
        probes.select("probe", (-monotonically_increasing_id()).alias("id"))
    )
    texts = (
        probes.select("id", col("probe").alias("text"))
        .union(candidates.select("id", "candidate"))
        .filter(isnotnull("text"))
        .repartition(get_shuffle_partitions(probes.sparkSession), "id")
    )
    patterns = _generate_patterns(
        texts.join(write_scratch_table(_find_branch_points(texts)), "id", "left"),
        max_distance,
    )

    # Few candidate patterns match any probe, so filter out the rest before the shuffle.
    probe_patterns = patterns.filter(~_is_candidate())
    candidate_patterns, _ = split_by_possible_match(
        patterns.filter(_is_candidate()), probe_patterns, _PATTERN_KEY
    )
    best_per_pattern = candidate_patterns.groupBy(*_PATTERN_KEY).agg(
        F.min("id").alias("match")
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast.
    pattern_matches = probe_patterns.join(best_per_pattern.hint("merge"), _PATTERN_KEY)
    nearest = deduplicate(pattern_matches, ["id"], ascending("distance", "match")).join(
        probes, "id"
    )
    matches = write_scratch_table(
        nearest.select("probe", "distance", col("match").alias("id"))
    )
    return salted_join(matches, candidates, ["id"], "inner").drop("id")


def _is_candidate() -> Column:
    return col("id") > 0


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return each string's branch point offsets in the arrays ``from_start`` and ``from_end``."""
    chars = split("text", "")
    scan_chars = array_append(
        when(col("backwards"), reverse(chars)).otherwise(chars), ""
    )
    # A trie node hashes the prefix scanned before a character. The empty string is the end marker.
    prefix_window = (
        Window.partitionBy("id", "backwards")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = write_scratch_table(
        texts.withColumn("backwards", explode(lit([False, True])))
        .select("id", "backwards", posexplode(scan_chars).alias("depth", "next"))
        .withColumn("step", xxhash64("backwards", "depth", "next"))
        .withColumn("node", zeroifnull(bit_xor("step").over(prefix_window)))
    )
    in_both_inputs = bool_or(_is_candidate()) & bool_or(~_is_candidate())
    branch_points = (
        transitions.groupBy("node")
        .agg((in_both_inputs & (F.min("step") != F.max("step"))).alias("is_fork"))
        .filter("is_fork")
    )
    return (
        salted_join(
            transitions.drop("next", "step"), branch_points, ["node"], "left_semi"
        )
        .groupBy("id")
        .agg(
            collect_list(when(~col("backwards"), col("depth"))).alias("from_start"),
            collect_list(when(col("backwards"), col("depth"))).alias("from_end"),
        )
    )


def _generate_patterns(texts: DataFrame, max_distance: int) -> DataFrame:
    """Generate each string's patterns, encoded as a wildcard count and two 64-bit hashes."""
    shapes = [list(shape) for shape in _PATTERN_SHAPES if shape[0] <= max_distance]
    num_wildcards, first_width, second_width = (col("shape")[i] for i in range(3))
    prefix_len = col("head")
    suffix_len = col("tail")
    remaining_len = col("length") - prefix_len - first_width - second_width

    prefix_lengths = when(num_wildcards == 0, lit([0])).otherwise(col("from_start"))
    # Adjacent wildcards need no second branch point; there may be none if a string omits both.
    suffix_lengths = coalesce(
        when(num_wildcards == 2, array_union("from_end", array(remaining_len))),
        array(remaining_len),
    )
    middle = substr("text", prefix_len + first_width + 1, remaining_len - suffix_len)
    segments = [left("text", prefix_len), middle, right("text", suffix_len)]
    return (
        texts.withColumn("length", length("text"))
        .withColumn("shape", explode(lit(shapes)))
        .withColumn("head", explode(prefix_lengths))
        .withColumn("tail", explode(suffix_lengths))
        .filter(suffix_len.between(0, remaining_len))
        .select(
            "id",
            num_wildcards.cast("long").alias("distance"),
            xxhash64(*segments).alias("digest"),
            xxhash64(*reversed(segments)).alias("reverse_digest"),
        )
    )
