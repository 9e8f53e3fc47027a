"""Staging for the billing source: clean and deduplicate visits, and fill in missing NPIs."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from caretally.cluster import (
    PartitionedScratchTable,
    checkpoint,
    is_small_input,
    write_scratch_table,
    repartition_if_small,
)
from caretally.domain import COMPLETED
from caretally.functions import all_not_null
from caretally.functions.npi import normalize_npi
from caretally.functions.numbers import clamp_non_negative, sum_if
from caretally.functions.text import standardize_text
from caretally.operators.dedup import deduplicate, most_frequent_per_key
from caretally.operators.frames import ascending, union_all
from caretally.operators.joins import LookupTable
from caretally.operators.key_filter import KeyFilter, key_digest, find_duplicate_digests

# Encounter ids are reused, so a visit's composite key also includes the patient and the date.
VISIT_KEY = ["encounter_id", "patient_id", "encounter_date"]
RAW_VISIT_KEY = ["encounter_id", "patient_mrn", "encounter_date"]

VISIT_COLUMNS = [
    "encounter_id",
    "patient_id",
    "provider_name",
    "provider_npi",
    "encounter_date",
    "department",
    "visit_type",
    "encounter_status",
    "wrvu",
    "charge_amount",
]
# The columns that the volume and cost models read.
COUNTED_COLUMNS = [
    "encounter_id",
    "provider_npi",
    "encounter_date",
    "visit_type",
    "encounter_status",
    "wrvu",
]
VISIT_VALUE_COLUMNS = [column for column in VISIT_COLUMNS if column not in VISIT_KEY]


def is_completed() -> Column:
    """Return a predicate that matches staged visits with a completed status."""
    return col("encounter_status") == COMPLETED


def is_missing_key() -> Column:
    """Return a predicate that matches raw rows with a null encounter id, patient or date."""
    return ~all_not_null(*RAW_VISIT_KEY)


def dedup_order() -> list[Column]:
    """Order a visit's rows by their non-key columns, so that deduplication is deterministic."""
    return ascending(*VISIT_VALUE_COLUMNS)


def build_npi_lookup(
    raw: DataFrame, strip_float_suffix: bool = False, counts: DataFrame | None = None
) -> DataFrame:
    """Return each provider name's most frequent NPI as ``known_npi``, with ``npi_frequency``.

    Every raw row with a name and an NPI is counted, even if staging drops it. NPIs that normalize
    to null are counted as null, which can be the most frequent value, so a name with mostly junk
    NPIs is not assigned an outlier. If ``counts`` from :func:`profile_extract` is given, it
    supplies the frequencies and ``raw`` is not scanned.
    """
    if counts is None:
        has_npi = isnotnull("provider_npi").cast("long")
        counts = _normalize_provider_columns(raw, strip_float_suffix).withColumn(
            "votes", has_npi
        )
    npi_counts = counts.filter(
        all_not_null("provider_name") & (col("votes") > 0)
    ).select("provider_name", col("npi").alias("known_npi"), "votes")
    return most_frequent_per_key(
        npi_counts, "provider_name", "known_npi", "npi_frequency", weight="votes"
    )


def build_missing_npi_lookup(
    raw: DataFrame, strip_float_suffix: bool = False
) -> DataFrame:
    """Like :func:`build_npi_lookup`, but only for names that have rows with a missing NPI.

    The same scan counts those rows as ``rows_to_fill``. Names with no known NPI, including the null
    name, are also returned because they can still be hot keys.
    """
    normalized = _normalize_provider_columns(raw, strip_float_suffix)
    return _find_names_missing_npi(
        normalized.groupBy("provider_name", "npi").agg(*_npi_count_exprs())
    )


def _normalize_provider_columns(raw: DataFrame, strip_float_suffix: bool) -> DataFrame:
    npi = normalize_npi("provider_npi", strip_float_suffix)
    return raw.withColumns(
        {"provider_name": standardize_text("provider_name"), "npi": npi}
    )


def _npi_count_exprs() -> list[Column]:
    return [count("provider_npi").alias("votes"), count("*").alias("rows")]


def _find_names_missing_npi(npi_counts: DataFrame) -> DataFrame:
    sort_key = struct(-col("votes"), isnull("npi"), "npi")
    npi_lookup = npi_counts.groupBy("provider_name").agg(
        F.min(sort_key)["npi"].alias("known_npi"),
        sum_if(isnull("npi"), "rows").alias("rows_to_fill"),
    )
    return npi_lookup.filter(col("rows_to_fill") > 0)


def encounter_cleaning_exprs(strip_float_suffix: bool = False) -> dict[str, Column]:
    """Return the cleaning expression for each non-key column of a raw encounter."""
    return {
        "provider_name": standardize_text("provider_name"),
        "provider_npi": normalize_npi("provider_npi", strip_float_suffix),
        "department": standardize_text("department"),
        "visit_type": standardize_text("visit_type", "upper"),
        "encounter_status": standardize_text("encounter_status", "upper"),
        "wrvu": clamp_non_negative("wrvu"),
        "charge_amount": clamp_non_negative("charge_amount"),
    }


def clean_encounters(raw: DataFrame, strip_float_suffix: bool = False) -> DataFrame:
    """Drop rows with an incomplete visit key and clean the rest. Extra columns pass through."""
    return (
        raw.filter(all_not_null(*RAW_VISIT_KEY))
        .withColumnRenamed("patient_mrn", "patient_id")
        .withColumns(encounter_cleaning_exprs(strip_float_suffix))
    )


class EncounterCleaner:
    """Cleans encounters and fills missing NPIs from a :func:`build_npi_lookup` table.

    The lookup's size is measured once, so the same cleaner can be reused across loads.
    """

    def __init__(
        self,
        npi_lookup: DataFrame,
        strip_float_suffix: bool = False,
        fill_count_column: str | None = None,
    ):
        self._strip_float_suffix = strip_float_suffix
        usable_lookup = (
            npi_lookup
            if fill_count_column
            else npi_lookup.filter(all_not_null("known_npi")).drop("npi_frequency")
        )
        self._known = LookupTable(usable_lookup, ["provider_name"], fill_count_column)

    @classmethod
    def for_extract(
        cls, raw: DataFrame, strip_float_suffix: bool = False
    ) -> "EncounterCleaner":
        """Create a cleaner for ``raw``, with an NPI lookup built from that same extract."""
        return cls(
            build_missing_npi_lookup(raw, strip_float_suffix),
            strip_float_suffix,
            "rows_to_fill",
        )

    @property
    def shuffles_to_fill(self) -> bool:
        """Whether the lookup is too large to broadcast, so filling NPIs requires a shuffle."""
        return not self._known.is_small

    def clean(self, raw: DataFrame) -> DataFrame:
        """Apply :func:`clean_encounters` and fill the NPIs that are null after normalization."""
        cleaned = clean_encounters(raw, self._strip_float_suffix)
        return self._known.fill(cleaned, "provider_npi", "known_npi")

    def visits(self, raw: DataFrame) -> DataFrame:
        """Clean ``raw`` and deduplicate by visit key. Each row is read once and shuffled."""
        cleaned = clean_encounters(
            repartition_if_small(raw, *RAW_VISIT_KEY), self._strip_float_suffix
        )
        return deduplicate(self._filled(cleaned), VISIT_KEY, dedup_order()).select(
            *VISIT_COLUMNS
        )

    def single_visits(self, raw: DataFrame) -> DataFrame:
        """Like :meth:`visits`, but assumes every row has a missing NPI and a unique visit key."""
        joined = self._known.join(clean_encounters(raw, self._strip_float_suffix))
        return joined.withColumn("provider_npi", col("known_npi")).select(
            *VISIT_COLUMNS
        )

    def _filled(self, cleaned: DataFrame) -> DataFrame:
        name = join_key = col("provider_name")
        if not self._known.is_small:
            # Rows that already have an NPI ignore the join result. Give them a synthetic join key
            # so that high-volume providers and exact duplicates do not skew the join.
            synthetic_key = xxhash64(*VISIT_KEY, spark_partition_id()).cast("string")
            join_key = when(isnull("provider_npi"), name).otherwise(synthetic_key)
        joined = self._known.join(
            cleaned.withColumns({"_name": name, "provider_name": join_key})
        )
        npi = coalesce("provider_npi", "known_npi")
        return joined.withColumns({"provider_name": col("_name"), "provider_npi": npi})


def profile_extract(
    raw: DataFrame, strip_float_suffix: bool = False, keys: list[str] = RAW_VISIT_KEY
) -> DataFrame:
    """Count ``votes`` and ``rows`` per name and NPI, and find duplicate keys, in a single scan.

    Each output row has either the ``digest`` of a possible duplicate key, or a ``provider_name``
    and ``npi``. ``votes`` counts the rows with a non-null raw NPI.
    """
    normalized = _normalize_provider_columns(raw, strip_float_suffix).withColumn(
        "digest", key_digest(*keys)
    )
    provider_columns = ["provider_name", "npi"]
    counts = normalized.groupingSets(
        [provider_columns, ["digest"]], *provider_columns, "digest"
    ).agg(*_npi_count_exprs())
    return checkpoint(counts.filter(isnull("digest") | (col("rows") > 1)))


def clean_and_deduplicate_visits(
    raw: DataFrame,
    strip_float_suffix: bool = False,
    counts: DataFrame | None = None,
    stored: bool = False,
    set_aside: bool = False,
) -> DataFrame:
    """Clean an extract, fill missing NPIs from its own rows, and deduplicate by visit key.

    Most rows have an NPI and a unique visit key, so they are cleaned without a shuffle. They are
    identified using ``counts`` from :func:`profile_extract`, which is computed here if not given.

    If the NPI lookup is too large to broadcast, the other rows are shuffled by name and again by
    visit key. A result that will be ``stored`` is computed only once, which justifies an extra scan
    so that rows that only lack an NPI skip the second shuffle. With ``set_aside``, the rows to be
    shuffled are first written to a scratch table, and only that table is scanned twice.
    """
    if counts is None:
        if is_small_input(raw):
            return EncounterCleaner.for_extract(raw, strip_float_suffix).visits(raw)
        counts = profile_extract(raw, strip_float_suffix)

    is_npi_count = isnull("digest")
    duplicate_filter = KeyFilter(counts.filter(~is_npi_count), col("digest"))
    is_missing_npi = isnull(normalize_npi("provider_npi", strip_float_suffix))
    unresolved, resolved = duplicate_filter.split(
        raw, RAW_VISIT_KEY, also=is_missing_npi
    )
    npi_lookup = _find_names_missing_npi(counts.filter(is_npi_count))
    cleaner = EncounterCleaner(npi_lookup, strip_float_suffix, "rows_to_fill")
    if stored and cleaner.shuffles_to_fill:
        candidates = (
            write_scratch_table(unresolved, compression="zstd") if set_aside else raw
        )
        possible_duplicates, unique_rows = duplicate_filter.split(
            candidates, RAW_VISIT_KEY
        )
        deduplicated = cleaner.visits(possible_duplicates).unionByName(
            cleaner.single_visits(unique_rows.filter(is_missing_npi))
        )
    else:
        deduplicated = cleaner.visits(unresolved)
    return (
        clean_encounters(resolved, strip_float_suffix)
        .select(*VISIT_COLUMNS)
        .unionByName(deduplicated)
    )


def stage_encounters(
    raw: DataFrame,
    loaded_at: datetime,
    strip_float_suffix: bool = False,
    stored: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one cleaned row per visit, with missing NPIs looked up by provider name."""
    visits = clean_and_deduplicate_visits(raw, strip_float_suffix, counts, stored)
    return to_staged_encounters(visits.withColumn("loaded_at", lit(loaded_at)))


class WorkingCopy(NamedTuple):
    """All staged ``visits``, plus their materialized columns (``written``) for cheap reads.

    ``may_share_ids`` is a subset of ``written`` that includes every row with a duplicate id.
    """

    visits: DataFrame
    written: DataFrame
    may_share_ids: DataFrame


def stage_working_copy(
    raw: DataFrame,
    loaded_at: datetime,
    strip_float_suffix: bool = False,
    columns: list[str] = VISIT_COLUMNS,
) -> WorkingCopy:
    """Stage a large extract to scratch storage in two scans.

    The first counts encounter ids and NPI frequencies. The second writes rows with an NPI and a
    unique id as cleaned visits, and writes the rest to separate partitions for
    :func:`stage_encounters`. Only ``columns`` are materialized for cleaned visits.
    """
    is_npi_count = isnull("digest")
    profile = profile_extract(raw, strip_float_suffix, ["encounter_id"])
    duplicate_filter = KeyFilter(profile.filter(~is_npi_count), col("digest"))
    flagged = duplicate_filter.mark(
        raw.filter(all_not_null(*RAW_VISIT_KEY)), ["encounter_id"], "_shares_id"
    )
    cleaning_exprs = encounter_cleaning_exprs(strip_float_suffix) | {
        "provider_npi": col("_npi")
    }
    state = (
        when(col("_shares_id"), "shares_id")
        .when(isnull("_npi"), "lacks_npi")
        .otherwise("settled")
    )
    is_resolved = col("state") == "settled"
    classified = (
        flagged.withColumn("_npi", normalize_npi("provider_npi", strip_float_suffix))
        .withColumn("state", state)
        .withColumnRenamed("patient_mrn", "patient_id")
        .withColumns(
            {
                c: when(is_resolved, cleaning_exprs[c]).otherwise(col(c))
                for c in cleaning_exprs
            }
        )
    )
    pruning_exprs = {
        c: when(~is_resolved, col(c)) for c in VISIT_COLUMNS if c not in columns
    }
    scratch_table = PartitionedScratchTable(
        classified.withColumns(pruning_exprs).select(*VISIT_COLUMNS, "state"),
        by="state",
    )

    def read_raw_partitions(*states: str) -> DataFrame:
        return scratch_table.read(*states).withColumnRenamed(
            "patient_id", "patient_mrn"
        )

    # Many distinct visits can share one id. Counting by the full key keeps them out of the shuffle.
    duplicate_digests = find_duplicate_digests(
        read_raw_partitions("shares_id"), RAW_VISIT_KEY
    )
    counts = profile.filter(is_npi_count).unionByName(
        duplicate_digests, allowMissingColumns=True
    )
    unresolved = read_raw_partitions("shares_id", "lacks_npi")
    staged = stage_encounters(
        unresolved, loaded_at, strip_float_suffix, stored=True, counts=counts
    )
    scratch_table.add(staged.select(*columns, lit("staged").alias("state")))

    full_visits = materialized = scratch_table.read("settled", "staged").select(
        *columns
    )
    if pruning_exprs:
        full_visits = union_all(
            df.select(*VISIT_COLUMNS) for df in (classified.filter(is_resolved), staged)
        )
    visits = to_staged_encounters(full_visits.withColumn("loaded_at", lit(loaded_at)))
    return WorkingCopy(
        visits,
        materialized,
        may_share_ids=scratch_table.read("staged").select(*columns),
    )


def to_staged_encounters(visits: DataFrame) -> DataFrame:
    """Project visits, which must include ``loaded_at``, to the staging schema."""
    return visits.select(
        col("encounter_id").alias("encounter_key"), *VISIT_COLUMNS, "loaded_at"
    )
