"""Bounded training samples that do not depend on the order or partitioning of the rows."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from caretally.cluster import write_scratch_table
from caretally.llm.corpus import id_and_text
from caretally.operators.dedup import deduplicate

MAX_CLASSES = 1000

_HASH_RANGE = 1 << 40
# The pre-filter oversamples to allow for sampling variance and duplicate keys.
_OVERSAMPLING_FACTOR = 2


def sample_per_class(
    df: DataFrame, label_col: str, key_col: str, max_rows: int
) -> DataFrame:
    """Draw a stratified sample of at most ``max_rows`` rows, with an equal cap per non-null label.

    Rows are selected by a hash of ``key_col``, and each key appears at most once per label. Rows
    are pre-filtered within their partitions, so the shuffle is on the order of the sample size.
    """
    df = df.filter(isnotnull(label_col))
    class_counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > min(MAX_CLASSES, max_rows):
        raise ValueError(
            f"{label_col} has more than {min(MAX_CLASSES, max_rows)} different values."
        )
    if not class_counts:
        return df.limit(0)
    rows_per_class = max_rows // len(class_counts)

    def is_within_threshold(thresholds: dict) -> Column:
        threshold_by_label = create_map(
            *[lit(item) for pair in thresholds.items() for item in pair]
        )
        return col("lot") <= threshold_by_label[col(label_col)]

    hashed = df.withColumn("lot", pmod(xxhash64(key_col), lit(_HASH_RANGE)))
    approx_thresholds = {
        label: math.ceil(
            _HASH_RANGE * min(1, _OVERSAMPLING_FACTOR * rows_per_class / count)
        )
        for label, count in class_counts
    }
    candidates = write_scratch_table(
        deduplicate(
            hashed.filter(is_within_threshold(approx_thresholds)),
            [label_col, "lot"],
            [col(key_col)],
        )
    )
    hashes_by_label = defaultdict(list)
    for label, key_hash in candidates.select(label_col, "lot").collect():
        hashes_by_label[label].append(key_hash)
    exact_thresholds = {
        label: max(sorted(hashes_by_label[label])[:rows_per_class], default=0)
        for label in approx_thresholds
    }
    return candidates.filter(is_within_threshold(exact_thresholds)).drop("lot")


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample of distinct ``doc_id`` values, broadcasting the sample.

    Unmatched ids are dropped. If several documents share an id, the text that sorts first is kept.
    """
    joined = documents.select(*id_and_text()).join(broadcast(sample), "doc_id")
    return deduplicate(joined, ["doc_id"], [col("text")])
