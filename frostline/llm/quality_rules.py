"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Text statistics are computed in one pass, without a shuffle. Each signal's distribution is stored
as counts in logarithmic buckets (DDSketch; Masson et al., 2019). The sketch has bounded size,
merges by addition and, unlike a sampling sketch, does not depend on row order.

A document is rejected if a signal falls far outside its group's interquartile range (IQR). A clean
group therefore loses no documents, whereas a fixed percentile would drop the same fraction of
every group.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_agg,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    map_from_arrays,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from frostline.functions.columns import let
from frostline.llm.expressions import (
    WORD,
    nested_literal,
    find_all_matches,
    text_or_empty,
)
from frostline.llm.rows import row_key, drop_matched_rows
from frostline.sources.scratch import materialize

# Quantiles are accurate to half a bucket. Values below MIN_SKETCH_VALUE are clamped to it.
BUCKET_RATIO = 1.02
MIN_SKETCH_VALUE = 1e-4
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A ratio of two counts. `least_spread` is a floor on the IQR for low-variance groups."""

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.12),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for two fixed rules and the adaptive thresholds fitted on documents that pass them.

    A signal may fall up to `tolerance` IQRs beyond its group's quartiles. A group smaller than
    `min_group_documents` falls back to the merged sketch of its language, then of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tolerance: float = 3.0
    min_group_documents: int = 50


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs` (doc_id, text, lang, source).

    Returns the document's `key` (id and text hash), the counts from `compute_text_stats`,
    `base_failed` (failed a fixed rule), `outliers` (signals outside their thresholds) and `kept`.
    A value exactly on a threshold passes.

    Texts are never truncated; null and empty texts have no words and fail. A null language or
    source forms its own group, and a null id is passed through. Duplicate rows are each counted
    and returned. Other columns are ignored, and empty input produces empty output.
    """
    counts = docs.select(
        row_key(),
        array("lang", "source").alias("group"),
        inline(array(compute_text_stats(text_or_empty()))),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    stats_df = materialize(counts, "text-measures").withColumn(
        "base_failed", base_failed
    )
    thresholds = adaptive_thresholds(
        sketch_signals(stats_df.filter(~col("base_failed"))), rules
    )
    thresholds = thresholds.groupBy("group").agg(
        sort_array(array_agg(struct("signal", "low", "high"))).alias("limits")
    )
    violations = F.filter(
        "limits",
        lambda limit: ~_compute_signals()[limit["signal"]].between(
            limit["low"], limit["high"]
        ),
    )
    return (
        stats_df.join(materialize(thresholds, "quality-thresholds"), "group", "left")
        .withColumn("outliers", coalesce(violations["signal"], array()))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("group", "limits")
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality_rules`, preserving all columns."""
    return drop_matched_rows(
        docs, evaluate_quality_rules(docs, rules).filter(~col("kept"))
    )


def compute_text_stats(text: Column) -> Column:
    """Return a struct of word, character and line counts for `text`.

    `word_chars` counts the code points in words, `n_symbols` the markup characters, and
    `n_capitals` the uppercase letters. `n_lines` counts the lines containing a word, and
    `n_dup_lines` how many of those duplicate an earlier line. `n_repeat_words` counts the words
    covered by trigrams that occur more than once, including the first occurrence.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        find_all_matches(text, WORD),
        lambda words: let(nonblank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting by hash makes duplicates adjacent in O(n log n)."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + step)["content"] for step in (-1, 1)
            )
            return (ngram["content"] == prev_hash) | (ngram["content"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_ngram)
    count = let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, count).otherwise(0)


def _compute_signals() -> Column:
    ratios = [col(s.part) / greatest(s.whole, lit(1)) for s in SIGNALS.values()]
    return map_from_arrays(lit(list(SIGNALS)), array(*ratios))


def sketch_signals(stats_df: DataFrame) -> DataFrame:
    """Build quantile sketches as (group, signal, bucket, documents) rows, mergeable by union."""
    values = stats_df.select(
        "group", explode(_compute_signals()).alias("signal", "value")
    )
    bucket = F.round(
        ln(greatest("value", lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_RATIO)
    )
    buckets = values.groupBy("group", "signal", bucket.cast("int").alias("bucket"))
    return buckets.agg(F.count("*").alias("documents"))


def adaptive_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute (group, signal, low, high) from each group's narrowest scope with enough data."""
    scopes = explode(array(*(F.slice("group", 1, depth) for depth in range(3))))
    scoped = sketches.withColumn("scope", scopes)
    merged = scoped.groupBy("scope", "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    window = Window.partitionBy("scope", "signal")
    cdf = F.sum("documents").over(window.orderBy("bucket")) / F.sum("documents").over(
        window
    )

    def quantile(q: float) -> Column:
        return F.pow(BUCKET_RATIO, F.min(when(col("share") >= q, col("bucket"))))

    quartiles = (
        merged.withColumn("share", cdf)
        .groupBy("scope", "signal")
        .agg(
            array(quantile(0.25), quantile(0.75)).alias("quartiles"),
            F.sum("documents").alias("documents"),
        )
        .filter((col("documents") >= rules.min_group_documents) | (size("scope") == 0))
    )
    group_quartiles = (
        scoped.select("group", "signal", "scope")
        .distinct()
        .join(quartiles, ["scope", "signal"])
        .groupBy("group", "signal")
        .agg(max_by("quartiles", size("scope")).alias("quartiles"))
    )
    settings = nested_literal(
        {name: signal._asdict() for name, signal in SIGNALS.items()},
        "map<string, struct<least_spread: double, two_sided: boolean>>",
    )[col("signal")]
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = rules.tolerance * greatest(q3 - q1, settings["least_spread"])
    low = when(settings["two_sided"], q1 - margin).otherwise(0.0)
    return group_quartiles.select(
        "group", "signal", low.alias("low"), (q3 + margin).alias("high")
    )
