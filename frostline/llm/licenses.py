"""License notice detection anywhere in a text, using MinHash LSH and only built-in Spark functions.

A notice is a small part of its document, so documents are split into sliding *windows* with 50%
overlap. Templates are grouped by length, and each group has its own window size: any occurrence of
a template, even one 25% longer, fits entirely in some window. This gives a lower bound on the
Jaccard similarity of a template and a window containing it, which determines the number of bands.

Windows and templates that share a band hash are then verified by exact containment. Shingles that
appear in no template cannot contribute to containment, so they are filtered out during the scan.
This can only increase the similarity of true matches, and avoids shuffling nearly all of the text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from frostline.functions.columns import let
from frostline.llm.expressions import (
    nested_literal,
    create_literal_df,
    find_all_matches,
)
from frostline.llm.license_templates import COMMON_LICENSES, TERMS, Template
from frostline.llm.rows import row_key
from frostline.sources.scratch import materialize, scratch_tables

# Maximum length of a notice relative to its template.
MAX_SPAN_RATIO = 1.25
# Template tables are broadcast up to this row count; above it, Spark chooses the join strategy.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class LicenseScanConfig:
    """Shingling, containment and LSH settings for a license scan.

    A window matches if it contains at least `min_containment` of a template's shingles, each
    `shingle_words` words long. Each band has `band_rows` MinHash values. Enough bands are used that
    a matching window shares none with its template with probability at most `miss_chance`.
    """

    shingle_words: int = 3
    min_containment: float = 0.8
    band_rows: int = 2
    miss_chance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("Need a containment in (0, 1] and a chance in (0, 1).")

    def bands(self, template_shingles: int, window_shingles: int) -> int:
        """Return the band count for the worst case: other templates' shingles fill the window."""
        min_overlap = self.min_containment * template_shingles
        jaccard = min_overlap / (window_shingles + template_shingles - min_overlap)
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(jaccard**self.band_rows))
        )


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    scan: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Find the best match for each template in each document of `docs` (doc_id, text).

    Returns the document's `key` (id and text hash), `license`, `terms`, `containment`, and the
    `start` and `end` word offsets. Words are lowercased runs of letters and digits. Ties go to the
    earliest match. A template shorter than one shingle matches nothing.
    """
    with scratch_tables(docs.sparkSession, "licenses") as store:
        templates_df = store(
            _build_template_shingles(docs.sparkSession, templates, scan)
        )
        # Collects only one row per stride, and strides are powers of two.
        min_sizes = (
            templates_df.groupBy("stride").agg(F.min(F.size("wanted"))).collect()
        )
        scales = [
            {"stride": stride, "smallest": size, "bands": scan.bands(size, 2 * stride)}
            for stride, size in sorted(min_sizes)
        ]
        max_bands = max((scale["bands"] for scale in scales), default=0)
        max_rows = sum(len(template.text) + max_bands for template in templates)

        def broadcast_if_small(df: DataFrame) -> DataFrame:
            return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df

        scale_rows = nested_literal(
            scales, "array<struct<stride: int, smallest: int, bands: int>>"
        )
        n_bands = F.filter(scale_rows, lambda scale: scale["stride"] == col("stride"))[
            0
        ]["bands"]
        lsh_index = templates_df.select(
            "template", _hash_lsh_bands(col("wanted"), n_bands, scan)
        )
        vocabulary = templates_df.select(explode("wanted").alias("shingle"))
        hits = docs.select(
            row_key(),
            posexplode(_hash_shingles(col("text"), scan)).alias("place", "shingle"),
        ).join(broadcast_if_small(vocabulary), "shingle", "left_semi")
        windows = store(_build_candidate_windows(store(hits), scale_rows, scan))

        # Deduplicate windows so identical shingle sets (e.g. a site-wide notice) are hashed once.
        distinct_windows = windows.select("stride", "bands", "shingles").distinct()
        matched_shingles = array_intersect("shingles", "wanted")
        verified = (
            distinct_windows.select(
                "stride",
                "shingles",
                _hash_lsh_bands(col("shingles"), col("bands"), scan),
            )
            .join(broadcast_if_small(lsh_index), "band")
            .select("stride", "shingles", "template")
            .distinct()
            .join(broadcast_if_small(templates_df), ["template", "stride"])
            .withColumn("containment", F.size(matched_shingles) / F.size("wanted"))
            .filter(col("containment") >= scan.min_containment)
        )
        matches = windows.join(store(verified), ["stride", "shingles"])
        return materialize(_best_matches(matches, scan), "license-notices")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    scan: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Return `doc_id`, `licenses`, the strictest `terms` and `notices` for each row of `docs`.

    A match that overlaps one with higher containment is dropped, which distinguishes licenses whose
    notices differ by one word; tied matches are both kept. Terms not in `TERMS` rank as strictest.

    Texts are never truncated. If there is no notice, as with null and empty texts, the arrays are
    empty and `terms` is null. Null ids are passed through, duplicate rows are each returned, and
    other columns are ignored. Empty input gives empty output.
    """
    notice = struct("start", "end", "license", "terms", "containment")
    matches = find_notices(docs, templates, scan)
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set(notice)).alias("found")
    )

    def overlaps_better_match(match: Column) -> Column:
        return exists(
            "found",
            lambda other: (other["containment"] > match["containment"])
            & (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )

    def rank_terms(terms: Column) -> Column:
        rank = array_position(array_append(lit(list(TERMS)), terms), terms)
        return struct(rank.alias("rank"), terms.alias("terms"))

    notices = coalesce(
        F.filter("found", lambda match: ~overlaps_better_match(match)), array()
    )
    rows = (
        docs.select(row_key())
        .join(matches_by_doc, "key", "left")
        .withColumn("notices", notices)
    )
    return rows.select(
        "key.doc_id",
        sort_array(array_distinct("notices.license")).alias("licenses"),
        array_max(transform("notices.terms", rank_terms))["terms"].alias("terms"),
        "notices",
    )


def _hash_shingles(text: Column, scan: LicenseScanConfig) -> Column:
    """Return an array with the hash of the shingle starting at each word."""

    def hash_word_ngrams(words: Column) -> Column:
        start_words = F.slice(
            words, 1, greatest(F.size(words) - scan.shingle_words + 1, lit(0))
        )
        offsets = range(1, scan.shingle_words)
        return transform(
            start_words,
            lambda word, i: xxhash64(
                word, *(get(words, i + offset) for offset in offsets)
            ),
        )

    words = find_all_matches(text, r"[\p{L}\p{N}]+")
    return let(transform(words, lambda word: lower(word)), hash_word_ngrams)


def _build_template_shingles(
    spark: SparkSession, templates: Sequence[Template], scan: LicenseScanConfig
) -> DataFrame:
    """Compute each template's distinct shingles (`wanted`) and its search window `stride`."""
    templates_df = create_literal_df(
        spark,
        (
            {"template": index, **template._asdict()}
            for index, template in enumerate(templates)
        ),
        "template: int, license: string, terms: string, text: string",
    )
    shingled = templates_df.withColumn("all", _hash_shingles(col("text"), scan)).filter(
        F.size("all") > 0
    )
    stride = (
        F.pow(2, ceil(log2(F.size("all") * MAX_SPAN_RATIO))).cast("int").alias("stride")
    )
    distinct_shingles = array_distinct("all").alias("wanted")
    return shingled.select("template", "license", "terms", stride, distinct_shingles)


def _build_candidate_windows(
    hits: DataFrame, scales: Column, scan: LicenseScanConfig
) -> DataFrame:
    """Build the windows, two strides long, with enough shingles to match a same-scale template."""
    last_window = floor(col("place") / col("stride"))
    return (
        hits.select("*", inline(scales))
        .withColumn(
            "window", explode(sequence(greatest(last_window - 1, lit(0)), last_window))
        )
        .groupBy("key", "stride", "smallest", "bands", "window")
        .agg(collect_set(struct("place", "shingle")).alias("hits"))
        .withColumn("shingles", sort_array(array_distinct("hits.shingle")))
        .filter(F.size("shingles") / col("smallest") >= scan.min_containment)
    )


def _hash_lsh_bands(shingles: Column, count: Column, scan: LicenseScanConfig) -> Column:
    """Explode to one row per LSH band, hashing the stride, band index and MinHash values."""

    def hash_band(band_index: Column) -> Column:
        def min_hash(row: int) -> Column:
            seed = band_index * scan.band_rows + row
            return array_min(
                transform(shingles, lambda shingle: xxhash64(seed, shingle))
            )

        return xxhash64("stride", band_index, *map(min_hash, range(scan.band_rows)))

    return explode(transform(sequence(lit(0), count - 1), hash_band)).alias("band")


def _best_matches(matches: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    positions = F.filter("hits", lambda hit: array_contains("wanted", hit["shingle"]))[
        "place"
    ]
    match = struct(
        (-col("containment")).alias("lack"),
        array_min(positions).alias("start"),
        (array_max(positions) + scan.shingle_words).alias("end"),
        "containment",
    )
    best = matches.groupBy("key", "template", "license", "terms").agg(
        F.min(match).alias("best")
    )
    return best.select(
        "key", "license", "terms", "best.containment", "best.start", "best.end"
    )
