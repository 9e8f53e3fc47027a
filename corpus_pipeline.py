"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication, benchmark
decontamination and sequence packing, in that order. Each takes a Spark session, the previous
stage's output, and the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Null text is treated as empty: it is non-toxic, duplicates other empty texts, and packs into one
token. Identical rows are deduplicated to one. Rows with a null ID are kept unless a duplicate has
an ID. The filters pass all columns through unchanged, regardless of name, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from caretally.cluster import new_scratch_dir, scratch_scope
from caretally.llm.corpus import read_table
from caretally.llm.decontamination import drop_contaminated
from caretally.llm.exact_duplicates import drop_exact_duplicates
from caretally.llm.near_duplicates import drop_near_duplicates
from caretally.llm.packing import pack_documents
from caretally.llm.toxicity import drop_toxic, train_seeded_chain


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on ``labels``; no-op without labels."""
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_seeded_chain(*training_tables))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, packed into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a shared scratch directory.

    A stage's intermediate tables are removed as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
