"""Provider entity resolution using fuzzy name matching and shared NPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
    zeroifnull,
)

from caretally.cluster import checkpoint
from caretally.functions.npi import is_well_formed_npi, normalize_npi
from caretally.functions.text import change_case, standardize_text
from caretally.operators.components import connected_components
from caretally.operators.frames import ascending
from caretally.operators.joins import LookupTable
from caretally.operators.similarity import find_nearest_texts


def suggest_npis(
    encounters: DataFrame, npi_lookup: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest an NPI for each name that lacks one, from the closest name that has a valid one.

    Names are compared in upper case by edit distance. Ties go to the highest NPI frequency.
    """
    has_name = col("provider_name") != ""
    names_missing_npi = checkpoint(
        encounters.filter(has_name & isnull("provider_npi"))
        .groupBy("provider_name")
        .agg(count("*").alias("null_npi_count"))
        .withColumn("probe", change_case("provider_name", "upper"))
    )
    tie_breakers = [desc("npi_frequency"), *ascending("matched_name")]
    candidates = npi_lookup.filter(has_name & is_well_formed_npi("known_npi")).select(
        change_case("provider_name", "upper").alias("candidate"),
        col("provider_name").alias("matched_name"),
        col("known_npi").alias("suggested_npi"),
        "npi_frequency",
    )
    probes = names_missing_npi.select("probe").distinct()
    best_matches = find_nearest_texts(
        probes, checkpoint(candidates), max_distance, tie_breakers
    )
    return names_missing_npi.join(best_matches, "probe", "left").select(
        "provider_name",
        "null_npi_count",
        "matched_name",
        "suggested_npi",
        col("distance").alias("edit_distance"),
    )


def build_identity_groups(raw: DataFrame) -> DataFrame:
    """Assign each provider name to a connected component of the names and NPIs linked by visits.

    Each name is first mapped to its minimum NPI. This reduces the search to an NPI-only graph with
    edges only for names that have multiple NPIs, which are a small fraction of all names.
    """
    name_npi_pairs = checkpoint(_links(raw))
    min_npis = LookupTable(
        name_npi_pairs.groupBy("provider_name").agg(F.min("npi").alias("node")),
        ["provider_name"],
    )
    roots = LookupTable(
        connected_components(min_npis.join(name_npi_pairs, "inner"), "npi", "node"),
        ["node"],
    )
    name_groups = roots.join(min_npis.table).select(
        "provider_name", coalesce("root", "node").alias("group_npi")
    )
    non_root_npis = roots.table.select(col("root").alias("group_npi"), "node")
    group_sizes = (
        name_groups.unionByName(non_root_npis, allowMissingColumns=True)
        .groupBy("group_npi")
        .agg(count("provider_name").alias("names"), (count("node") + 1).alias("npis"))
    )
    with_sizes = LookupTable(group_sizes, ["group_npi"]).join(name_groups)
    return with_sizes.select(
        "provider_name",
        "group_npi",
        coalesce("names", lit(1)).alias("names_in_group"),
        zeroifnull("npis").alias("npis_in_group"),
    )


def _links(raw: DataFrame) -> DataFrame:
    """Deduplicate (name, NPI) pairs and normalize the NPIs, setting invalid ones to null."""
    pairs = raw.select(
        standardize_text("provider_name").alias("provider_name"), "provider_npi"
    )
    return (
        pairs.filter(col("provider_name") != "")
        .distinct()
        .withColumn("npi", normalize_npi("provider_npi"))
        .select(
            "provider_name", when(is_well_formed_npi("npi"), col("npi")).alias("npi")
        )
    )
