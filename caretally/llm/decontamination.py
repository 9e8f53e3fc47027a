"""Benchmark decontamination: detect exact and edited copies of test items in training documents.

Rare word n-grams from the benchmark items serve as seeds. Joining on them yields candidate
passages, which are verified with word-level Smith-Waterman alignment. The corpus is scanned twice
but never shuffled: Bloom filters pass only the few n-grams and documents that could match in the
join. There is no limit on the benchmark size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from caretally.cluster import write_scratch_table
from caretally.llm.alignment import MATCH_SCORE, smith_waterman
from caretally.llm.bloom import BloomFilter, split_by_id
from caretally.llm.corpus import nest_documents, id_and_text, text_digest
from caretally.llm.tasks import (
    Columns,
    to_list_array,
    map_slices,
    to_python_strings,
    rows_to_columns,
)
from caretally.llm.text import RaggedArray, Words, ngrams
from caretally.operators.dedup import deduplicate
from caretally.operators.joins import LookupTable

_WORD = np.dtype("<u4")
# Every corpus n-gram is probed, so keep the Bloom filters sparse to limit false positives.
_KEYS_PER_CELL = 0.125


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings that determine when a passage matches a benchmark item.

    A seed is an n-gram of ``seed_words`` words that occurs in at most ``rare_contexts`` distinct
    contexts (pairs of neighbours) in the corpus; the rarer half of an item's n-grams always
    qualifies. Counting contexts rather than documents keeps a passage rare however often it is
    duplicated. The number of items that share an n-gram has no effect. ``prompts`` lists
    boilerplate that does not identify an item, such as instructions: where an item contains a
    full prompt, the n-grams inside it are not used as seeds.

    An alignment scores +2 per matching word and -1 per mismatch or gap. It is a match if it scores
    at least as high as a verbatim copy of a ``share`` fraction of the item. This threshold is
    clamped between ``fewest_words`` and ``enough_words`` words, and capped at the item length.
    """

    seed_words: int = 3
    rare_contexts: int = 32
    share: float = 0.5
    fewest_words: int = 9
    enough_words: int = 13
    prompts: tuple[str, ...] = ()

    def least_score(self, item_words: int) -> int:
        """Return the minimum alignment score needed to match an item of this length."""
        min_words = min(
            max(self.share * item_words, self.fewest_words),
            self.enough_words,
            item_words,
        )
        return math.ceil(MATCH_SCORE * min_words)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, item_id, score, start_word, end_word`` for each matching row and item.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. ``score`` is 1 for a
    verbatim copy of the whole item. The match spans the document's words ``start_word:end_word``,
    with ties broken by earliest position. Case and punctuation are ignored. Items with identical
    words are deduplicated, keeping the lowest id. Items and documents that are null or shorter
    than a seed never match.
    """
    _, leaks = _find_best_alignments(documents, benchmark, rules)
    return leaks.select("doc_id", "item_id", "score", "start_word", "end_word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best :func:`find_leaks` match for every row.

    Ties are broken by lowest item id. Clean rows have score 0 and a null item id and span.
    Duplicate rows and rows with null ids are each evaluated on their own text.
    """
    rows, leaks = _find_best_alignments(documents, benchmark, rules)
    sort_key = struct(
        (-col("score")).alias("shortfall"), "item_id", "start_word", "end_word"
    )
    leaks_by_row = leaks.groupBy("row").agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return rows.join(leaks_by_row, "row", "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce(-col("best.shortfall"), lit(0.0)).alias("score"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        "best.start_word",
        "best.end_word",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that :func:`find_contamination` marks clean, shuffling very few of them."""
    _, leaks = _find_best_alignments(documents, benchmark, rules)
    contaminated = write_scratch_table(leaks.select("doc_id", "digest"))
    candidates, clean = split_by_id(documents, contaminated)
    digest_lookup = LookupTable(
        contaminated.groupBy("digest").count(), ["digest"], row_count="count"
    )
    with_digest = nest_documents(candidates).withColumn(
        "digest", text_digest("document.text")
    )
    return clean.union(
        digest_lookup.join(with_digest, "left_anti").select("document.*")
    )


def _find_best_alignments(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every document's ``row`` id, and the best alignment per row and item."""
    texts = documents.select(*id_and_text())
    items = _prepare_benchmark_items(benchmark, rules)
    seeds, item_segments = _group_seeds_into_segments(
        _find_rare_seeds(items, texts, rules)
    )
    find_hits = partial(
        _find_hits,
        seeds=BloomFilter(seeds.select("gram"), _KEYS_PER_CELL),
        width=rules.seed_words,
    )
    schema = "doc_id long, digest binary, hits array<struct<gram: long, at: long>>, words binary"
    scanned = map_slices(
        texts.withColumn("digest", text_digest("text")), find_hits, schema
    )
    scanned = write_scratch_table(
        scanned.withColumn("row", monotonically_increasing_id())
    )

    # Both sides of these joins are materialized or freshly shuffled, so adaptive query execution
    # can split a skewed seed, segment or item key across many tasks.
    hits = scanned.select("row", inline("hits")).join(seeds, "gram")
    segment_hits = hits.select(
        "row", "stretch", (col("at") - col("offset")).alias("at")
    )
    word_bytes = _WORD.itemsize
    words = substring("words", col("start") * word_bytes + 1, col("span") * word_bytes)
    passages = (
        _merge_hits_into_passages(
            segment_hits.distinct().join(item_segments, "stretch")
        )
        .join(scanned.filter(isnotnull("words")), "row")
        .select("row", "doc_id", "digest", "item", "start", words.alias("passage"))
        .join(items.select("item", "item_id", "words"), "item")
    )
    schema = (
        "row long, doc_id long, digest binary, item long, item_id long,"
        " score double, start_word long, end_word long"
    )
    aligned = map_slices(
        passages, partial(_align, rules=rules), schema, sized_by="passage"
    )
    order = [desc("score"), col("start_word"), col("end_word")]
    return scanned.select("row", "doc_id"), deduplicate(aligned, ["row", "item"], order)


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return ``item, item_id, words, grams`` per distinct item, with prompt n-grams set to null."""

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(to_python_strings(batch["text"])).hashes()
        grams = ngrams(words, rules.seed_words)
        packed = [word_hashes.astype(_WORD).tobytes() for word_hashes in words.each()]
        masked_grams = pa.array(
            grams.values.view(np.int64), mask=_in_prompts(grams, rules)
        )
        return batch["item_id"], packed, to_list_array(masked_grams, grams.offsets)

    texts = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    tokenized = map_slices(
        texts, tokenize_batch, "item_id long, words binary, grams array<long>"
    )
    deduped = deduplicate(tokenized, ["words"], [asc_nulls_last("item_id")])
    return write_scratch_table(
        deduped.withColumn("item", monotonically_increasing_id())
    )


def _in_prompts(grams: RaggedArray, rules: ContaminationConfig) -> np.ndarray:
    """Return a boolean mask of the item n-grams that fall inside a configured prompt."""
    mask = np.zeros(len(grams.values), bool)
    for prompt in rules.prompts:
        prompt_grams = ngrams(Words([prompt]).hashes(), rules.seed_words)
        if length := len(prompt_grams.values):
            windows = ngrams(grams, length)
            matches = np.flatnonzero(
                windows.values == ngrams(prompt_grams, length).values[0]
            )
            for start in (
                matches + (grams.offsets - windows.offsets)[windows.owners()[matches]]
            ):
                mask[start : start + length] = True
    return mask


def _find_rare_seeds(
    items: DataFrame, texts: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return ``gram, item, place, item_words`` for the item n-grams that are rare in the corpus."""
    item_words = (size("grams") + rules.seed_words - 1).alias("item_words")
    grams = items.select("item", item_words, posexplode("grams").alias("place", "gram"))
    grams = grams.filter(isnotnull("gram"))
    bloom_filter = BloomFilter(grams.select("gram"), _KEYS_PER_CELL)

    def find_contexts(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = ngrams(
            Words(to_python_strings(batch["text"])).hashes(), rules.seed_words
        )
        hit_indices = bloom_filter.may_hold(hashes)
        prev_hashes = hashes.take(hit_indices - 1, mode="clip") * ~np.isin(
            hit_indices, offsets
        )
        next_hashes = hashes.take(hit_indices + 1, mode="clip") * ~np.isin(
            hit_indices + 1, offsets
        )
        return hashes[hit_indices].view(np.int64), (prev_hashes - next_hashes).view(
            np.int64
        )

    contexts = map_slices(
        texts.select("text"), find_contexts, "gram long, context long"
    )
    counts = contexts.groupBy("gram").agg(count_distinct("context").alias("contexts"))
    rank = percent_rank().over(Window.partitionBy("item").orderBy("contexts"))
    ranked = (
        grams.join(counts, "gram", "left")
        .fillna(0, ["contexts"])
        .withColumn("rank", rank)
    )
    rare = ranked.filter(
        (col("contexts") <= rules.rare_contexts) | (col("rank") <= 0.5)
    )
    return write_scratch_table(rare.select(*grams.columns))


def _group_seeds_into_segments(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Losslessly normalize seeds into ``stretch, gram, offset`` and each segment's item positions.

    A segment, keyed by ``stretch``, groups the seeds of an item that occur in the same set of
    items. A passage shared by many items is therefore stored once, and a copy of it joins to each
    item once rather than once per word.
    """
    item_set_hashes = seeds.groupBy("gram").agg(
        bit_xor(xxhash64("item")).alias("owners")
    )
    grouped = (
        seeds.join(write_scratch_table(item_set_hashes), "gram")
        .groupBy("item", "item_words", "owners")
        .agg(
            F.min("place").alias("place"),
            collect_list(struct("place", "gram")).alias("own"),
        )
    )
    grams = transform(
        sort_array("own"),
        lambda seed: struct(
            seed["gram"].alias("gram"), (seed["place"] - col("place")).alias("offset")
        ),
    )
    item_segments = grouped.select("item", "item_words", "place", grams.alias("grams"))
    item_segments = write_scratch_table(
        item_segments.withColumn("stretch", xxhash64("grams"))
    )
    segments = write_scratch_table(
        item_segments.select("stretch", inline("grams")).distinct()
    )
    return segments, item_segments.drop("grams")


def _find_hits(batch: pa.RecordBatch, seeds: BloomFilter, width: int) -> Columns:
    """Return each text's candidate seed hits, plus its word hashes if it has at least one hit."""
    words = Words(to_python_strings(batch["text"])).hashes()
    grams = ngrams(words, width)
    indices = seeds.may_hold(grams.values)
    indices = RaggedArray(indices, np.searchsorted(indices, grams.offsets))
    fields = (
        grams.values[indices.values].view(np.int64),
        indices.values - grams.offsets[indices.owners()],
    )
    hits = to_list_array(
        pa.StructArray.from_arrays(fields, ["gram", "at"]), indices.offsets
    )
    packed = [
        w.astype(_WORD).tobytes() if n else None
        for w, n in zip(words.each(), indices.sizes())
    ]
    return batch["doc_id"], batch["digest"], hits, packed


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge hits that imply a similar item start position into one ``start, span`` passage.

    Each passage is padded by half the item length on both sides to allow for inserted words.
    """
    length = col("item_words")
    item_start = col("at") - col("place")
    buckets = hits.groupBy("row", "item", length, floor(item_start / length))
    merged = buckets.agg(
        F.min(item_start).alias("first"), F.max(item_start).alias("last")
    )
    start = greatest(col("first") - ceil(length / 2), lit(0))
    span = col("last") + length + ceil(length / 2) - start
    return merged.select("row", "item", start.alias("start"), span.alias("span"))


def _align(batch: pa.RecordBatch, rules: ContaminationConfig) -> Columns:
    match_indices, matches = [], []
    columns = [batch[name].to_pylist() for name in ("words", "passage", "start")]
    for index, (words, passage, start) in enumerate(zip(*columns)):
        item = np.frombuffer(words, _WORD)
        best = smith_waterman(
            item, np.frombuffer(passage, _WORD), rules.least_score(len(item))
        )
        if best:
            match_indices.append(index)
            matches.append(
                (
                    best.score / (MATCH_SCORE * len(item)),
                    start + best.start,
                    start + best.end,
                )
            )
    keys = batch.select(["row", "doc_id", "digest", "item", "item_id"])
    return *keys.take(pa.array(match_indices, pa.int64())).columns, *rows_to_columns(
        matches, 3
    )
