"""Detect benchmark contamination in training text, including edited or partly paraphrased items.

1. Each item's rare n-grams are selected as *seeds*. Rarity is based on corpus unigram frequencies
   rather than n-gram frequencies, so an item that leaked a million times keeps all its seeds.
2. A Bloom filter of the seeds selects candidate *passages* before the shuffle. Its size is capped;
   a saturated filter produces more false positives but no false negatives.
3. Passages are joined to items on their seeds, and each pair is scored by Smith-Waterman alignment.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from frostline.llm.alignment import MATCH, smith_waterman
from frostline.llm.rows import row_key, drop_matched_rows
from frostline.llm.words import (
    Words,
    to_hash_list_array,
    ranges,
    run_starts,
    split_batches,
    tokenize_and_hash,
)
from frostline.sources.scratch import materialize, scratch_tables

# Hash buckets for word counts. Only relative frequencies are used, so this need not grow with the corpus.
FREQUENCY_BUCKETS = 1 << 16
# The Bloom filter uses four 64-bit cells per seed, capped at 32 MB.
FILTER_CELLS_PER_SEED = 4
MAX_FILTER_CELLS = 1 << 22

# Non-ASCII punctuation: Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_ALIGNMENT_COLUMNS = ("start", "end", "score", "similarity")


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching text against a benchmark item.

    An alignment must score at least `min_similarity` times the item's exact-match score, or as
    much as `verbatim_words` consecutive matching words. Items shorter than `min_item_words` are
    skipped because they match by chance.

    A seed is an n-gram of `seed_words` words with at least `min_seed_bits` of surprisal. Each item
    always keeps its `min_seeds` most distinctive n-grams, so an exact copy is always found.

    Other seeds that occur in more than `max_seed_items` distinct items are *template* seeds. They
    are aligned like any other seed, but their matches must meet `min_similarity`.
    """

    min_similarity: float = 0.5
    verbatim_words: int = 13
    min_item_words: int = 5
    seed_words: int = 3
    min_seed_bits: float = 27.0
    max_seed_items: int = 32
    min_seeds: int = 4

    def __post_init__(self) -> None:
        if (
            not 1 <= self.seed_words <= self.min_item_words
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "Need 1 <= seed_words <= min_item_words and a similarity in (0, 1]."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find spans in `docs` (doc_id, text) that match an item in `benchmark` (item_id, text).

    Returns the best alignment for each passage and item: the document's `key` (id and text hash),
    `item_id`, `start` and `end` (word offsets in the document), `score` and `similarity` (the score
    as a fraction of the exact-match score). Case and punctuation are ignored.

    Texts are searched without truncation; null and empty texts match nothing. Null ids are passed
    through, duplicate rows on either side are reported once, and other columns are ignored. If
    either table is empty, so is the result.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key(), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    with scratch_tables(spark, "leaks") as store:
        tokenized_items = store(_tokenize_benchmark(benchmark, config))
        items = store(
            tokenized_items.groupBy("item_words").agg(F.min("item").alias("item"))
        )
        item_ids = (
            tokenized_items.drop("item")
            .join(items, "item_words")
            .select("item", "item_id")
        )
        seeds = store(_select_rare_seeds(items, _compute_word_surprisal(texts), config))
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(seeds))
        margin = _alignment_margin(items.agg(F.max(size("item_words"))).first()[0] or 0)
        passages = texts.mapInArrow(
            lambda batches: _extract_candidate_passages(
                batches, bloom_filter.value, margin, config
            ),
            f"key {key_type}, first_word bigint, words array<bigint>, "
            "seed array<bigint>, place array<bigint>",
        )
        passages = store(passages.withColumn("passage", monotonically_increasing_id()))
        non_template_position = when(col("own"), col("place"))
        candidate_pairs = (
            passages.select("passage", inline(arrays_zip("seed", "place")))
            .join(seeds, "seed")
            .groupBy("passage", "item")
            .agg(
                F.min("place").alias("first_seed"),
                F.max("place").alias("last_seed"),
                F.min(non_template_position).alias("first_own"),
                F.max(non_template_position).alias("last_own"),
            )
            .join(passages.drop("seed", "place"), "passage")
            .join(items, "item")
        )
        matches = candidate_pairs.mapInArrow(
            lambda batches: _align_pairs(batches, config),
            f"key {key_type}, item bigint, start bigint, end bigint, score bigint, "
            "similarity double",
        )
        matches = matches.join(item_ids, "item").select(
            "key", "item_id", *_ALIGNMENT_COLUMNS
        )
        return materialize(matches.distinct(), "leaks")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Summarize `find_contamination` per row of `docs` as `doc_id`, `contaminated` and `n_items`.

    `item_id` and `similarity` describe the best match, with ties broken by lowest `item_id`. They
    are null and 0 for a clean document.
    """
    best_match = F.min(struct((-col("similarity")).alias("distance"), "item_id"))
    doc_summaries = (
        find_contamination(docs, benchmark, config)
        .groupBy("key", "item_id")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    report = docs.select(row_key()).join(doc_summaries, "key", "left")
    return report.select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        coalesce(-col("closest.distance"), lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return drop_matched_rows(docs, find_contamination(docs, benchmark, config))


def _tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words and hash them."""
    lowered = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " ")
    validity, offsets, data = lowered.buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    buffers = [validity, offsets, normalized_data]
    return tokenize_and_hash(pa.Array.from_buffers(lowered.type, len(lowered), buffers))


def _frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (FREQUENCY_BUCKETS - 1)


def _alignment_margin(item_words: int) -> int:
    """Return how many words to search on each side of a seed, allowing one insertion per item word."""
    return 2 * item_words


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute each hash bucket's surprisal: -log2 of its relative frequency in the corpus."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in split_batches(batches):
            buckets = _frequency_buckets(_tokenize_alphanumeric(batch["text"]).hashes)
            counts += np.bincount(buckets, minlength=FREQUENCY_BUCKETS)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "cell bigint, words bigint"
    )
    buckets, word_counts = partial_counts.groupBy("cell").sum("words").toArrow().columns
    counts = np.ones(FREQUENCY_BUCKETS)
    counts[buckets.to_numpy()] += word_counts.to_numpy()
    return np.log2(counts.sum() / counts).astype(np.float32)


def _tokenize_benchmark(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _tokenize_alphanumeric(batch["text"])
            hash_lists = to_hash_list_array(words.hashes, words.lengths)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "item_words": hash_lists}
            )

    return (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .distinct()
        .mapInArrow(tokenize, "item_id bigint, item_words array<bigint>")
        .filter(size("item_words") >= config.min_item_words)
        .withColumn("item", monotonically_increasing_id())
    )


def _select_rare_seeds(
    items: DataFrame, surprisal: np.ndarray, config: ContaminationConfig
) -> DataFrame:
    """Select each item's seed n-grams and return them as (item, seed, mask, own).

    `mask` is the seed's bitmask within its Bloom filter cell, and `own` is false for template seeds.
    """

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hash_lists = batch["item_words"]
            words = Words(
                hash_lists.values.to_numpy().view(np.uint64),
                hash_lists.offsets.to_numpy(),
            )
            hashes, starts, item_indices = words.ngrams(config.seed_words)
            word_surprisal = surprisal[_frequency_buckets(words.hashes)]
            columns = {
                "item": batch["item"].take(item_indices),
                "seed": hashes.view(np.int64),
                "mask": _bloom_masks(hashes),
                "bits": sum(
                    word_surprisal[starts + offset]
                    for offset in range(config.seed_words)
                ),
            }
            yield pa.record_batch(columns)

    schema = "item bigint, seed bigint, mask bigint, bits float"
    ngrams = items.mapInArrow(extract_ngrams, schema).distinct()
    item_counts = ngrams.groupBy("seed").agg(count("*").alias("items"))
    clamped_count = greatest("items", lit(config.max_seed_items))
    rank = row_number().over(
        Window.partitionBy("item").orderBy(clamped_count, desc("bits"), "seed")
    )
    is_top_ranked = col("rank") <= config.min_seeds
    is_non_template = (is_top_ranked | (col("items") <= config.max_seed_items)).alias(
        "own"
    )
    ranked = ngrams.join(item_counts, "seed").withColumn("rank", rank)
    seeds = ranked.filter(is_top_ranked | (col("bits") >= config.min_seed_bits))
    return seeds.select("item", "seed", "mask", is_non_template)


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    """Set three mask bits from the high bits of each hash. The low bits select the filter cell."""
    signed = hashes.view(np.int64)
    return (
        1 << (signed >> 58 & 63) | 1 << (signed >> 52 & 63) | 1 << (signed >> 46 & 63)
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_cells = min(
        1 << (seeds.count() * FILTER_CELLS_PER_SEED).bit_length(), MAX_FILTER_CELLS
    )
    cell_masks = seeds.groupBy(col("seed").bitwiseAND(n_cells - 1)).agg(bit_or("mask"))
    cells, masks = cell_masks.toArrow().columns
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cells.to_numpy()] = masks.to_numpy()
    return bloom_filter


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch],
    bloom_filter: np.ndarray,
    margin: int,
    config: ContaminationConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the passages within `margin` words of Bloom filter hits, with the matching n-grams."""
    for batch in split_batches(batches):
        words = _tokenize_alphanumeric(batch["text"])
        hashes, positions, doc_indices = words.ngrams(config.seed_words)
        masks = _bloom_masks(hashes)
        is_hit = (
            bloom_filter[hashes.view(np.int64) & (len(bloom_filter) - 1)] & masks
            == masks
        )
        hashes = hashes[is_hit]
        positions = positions[is_hit]
        doc_indices = doc_indices[is_hit]
        first_hits = np.flatnonzero(
            run_starts(doc_indices) | (np.diff(positions, prepend=0) > 2 * margin)
        )
        n_seeds = np.diff(first_hits, append=len(positions))
        doc_indices = doc_indices[first_hits]
        starts = np.maximum(positions[first_hits] - margin, words.bounds[doc_indices])
        lengths = (
            np.minimum(
                positions[first_hits + n_seeds - 1] + margin,
                words.bounds[doc_indices + 1],
            )
            - starts
        )
        columns = {
            "key": batch["key"].take(doc_indices),
            "first_word": starts - words.bounds[doc_indices],
            "words": to_hash_list_array(words.hashes[ranges(starts, lengths)], lengths),
            "seed": to_hash_list_array(hashes, n_seeds),
            "place": to_hash_list_array(
                positions - np.repeat(starts, n_seeds), n_seeds
            ),
        }
        yield pa.record_batch(columns)


def _align_pairs(
    batches: Iterable[pa.RecordBatch], config: ContaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        positions = batch.select(
            ["first_word", "first_seed", "last_seed", "first_own", "last_own"]
        )
        for row, (offset, *seed_bounds) in enumerate(
            zip(*positions.to_pydict().values(), strict=True)
        ):
            item = batch["item_words"][row].values.to_numpy()
            text = batch["words"][row].values.to_numpy()
            if alignment := _find_best_alignment(
                item, text, tuple(seed_bounds[:2]), tuple(seed_bounds[2:]), config
            ):
                score, start, end = alignment
                matches.append(
                    (
                        row,
                        start + offset,
                        end + offset,
                        score,
                        score / (MATCH * len(item)),
                    )
                )
        if matches:
            row_indices, *values = map(list, zip(*matches, strict=True))
            pairs = batch.select(["key", "item"]).take(row_indices)
            yield pa.record_batch(
                [*pairs.columns, *values],
                names=[*pairs.column_names, *_ALIGNMENT_COLUMNS],
            )


def _find_best_alignment(
    item: np.ndarray,
    text: np.ndarray,
    seed_span: tuple,
    non_template_span: tuple,
    config: ContaminationConfig,
) -> tuple[int, int, int] | None:
    """Return (score, start, end) for an alignment that meets the threshold, or None.

    `seed_span` holds the first and last seed positions, and `non_template_span` holds the same
    for non-template seeds.
    """
    min_words_by_span = {seed_span: config.min_similarity * len(item)}
    if None not in non_template_span:
        min_words_by_span[non_template_span] = min(
            min_words_by_span[seed_span], config.verbatim_words
        )
    for (first_seed, last_seed), min_words in min_words_by_span.items():
        min_score = math.ceil(MATCH * min_words)
        window_start = max(first_seed - _alignment_margin(len(item)), 0)
        window = text[window_start : last_seed + _alignment_margin(len(item))]
        # Only shared words can score, so this upper bound prunes most templates before alignment.
        if MATCH * np.isin(item, window).sum() >= min_score:
            score, end = smith_waterman(item, window)
            if score >= min_score:
                _, length = smith_waterman(item[::-1], window[:end][::-1])
                return score, window_start + end - length, window_start + end
    return None
