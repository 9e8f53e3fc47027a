"""Queries that run the corpus operators with production settings on a directory of tables.

``source`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower

from caretally.cluster import new_scratch_dir
from caretally.llm.corpus import fold, read_table
from caretally.llm.decontamination import find_contamination
from caretally.llm.exact_duplicates import find_exact_duplicates
from caretally.llm.language_id import identify_languages, train_language_model
from caretally.llm.main_text import extract_main_text
from caretally.llm.near_duplicates import find_near_duplicates
from caretally.llm.packing import pack_documents
from caretally.llm.quality import score_quality, train_quality_model
from caretally.llm.token_counts import count_tokens
from caretally.llm.toxicity import score_toxicity, train_seeded_chain
from caretally.llm.warc import read_archive, write_archive


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language, excluding the ``held_out`` third from training."""
    documents = read_table(spark, source, "documents")
    held_out = fold(3).eqNullSafe(1)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Flag toxic documents and score how likely each document is to insult, degrade or threaten."""
    documents = read_table(spark, source, "documents")
    chain = train_seeded_chain(documents, read_table(spark, source, "labels"))
    return score_toxicity(documents, chain)


def quality_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fifth from training."""
    documents = read_table(spark, source, "documents")
    held_out = fold(5).eqNullSafe(0)
    trusted = read_table(spark, source, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    model = train_quality_model(documents.filter(~held_out), trusted)
    predicted = (col("score") >= threshold).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return whether each document is contaminated, and its best-matching benchmark item."""
    documents = read_table(spark, source, "documents")
    return find_contamination(documents, read_table(spark, source, "benchmark"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus and adverts."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_counts(spark: SparkSession, source: str, limit: int = 512) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over ``limit`` tokens."""
    counts = count_tokens(read_table(spark, source, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_table(spark, source, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def archived_pages(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and list its records."""
    folder = folder or new_scratch_dir(spark)
    write_archive(read_table(spark, source, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )
