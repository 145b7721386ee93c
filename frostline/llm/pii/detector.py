"""Classify candidate PII spans with boosted trees and redact the accepted ones.

Detection and redaction run within each document's row, so there is no shuffle and no key skew.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from frostline.functions.columns import let
from frostline.llm.expressions import nested_literal, find_all_matches, exclusive_scan
from frostline.llm.pii.boosting import (
    Tree,
    fit_trees,
    logistic,
    predict_margin,
    platt_scaling,
)
from frostline.llm.pii.candidates import (
    PII_TYPES,
    LOOSE_PATTERNS,
    STRICT_PATTERNS,
    extract_features,
    is_valid,
    find_candidates,
)

# Annotated texts are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4
# Beta of the F-score used to tune thresholds: a false negative costs more than a false positive.
RECALL_WEIGHT = 2.0
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling coefficients and a probability threshold per PII type."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its proposed type."""
        log_odds = (
            self.slope * predict_margin(self.trees, extract_features(candidate))
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def fit_detector(
    annotated_docs: DataFrame,
    max_candidates: int = 50_000,
    num_trees: int = 60,
    depth: int = 5,
) -> PiiDetector:
    """Train a detector on `text` and its ground-truth `spans`, an array of (kind, start, end).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most
    `max_candidates`, sampled by text hash, are collected to the driver. Raises `ValueError` unless
    the training and calibration sets each contain both positive and negative examples.
    """
    candidate = col("candidate")
    candidates = annotated_docs.select(
        "*", explode(find_candidates(col("text"), LOOSE_PATTERNS)).alias("candidate")
    )
    is_positive = exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    examples = candidates.select(
        xxhash64("text").alias("draw"),
        "candidate.kind",
        extract_features(candidate).alias("features"),
        coalesce(is_positive, lit(False)).alias("label"),
    )
    rows = examples.orderBy(*examples.columns).limit(max_candidates).collect()
    if len({(row.draw % CALIBRATION_FOLDS == 0, row.label) for row in rows}) < 4:
        raise ValueError(
            "Too few annotated texts: need both personal data and look-alikes."
        )
    text_hashes, pii_types, features, labels = map(np.array, zip(*rows, strict=True))
    is_holdout = text_hashes % CALIBRATION_FOLDS == 0
    trees = fit_trees(
        np.asfortranarray(features[~is_holdout]), labels[~is_holdout], num_trees, depth
    )
    margins = sum(tree.predict(features[is_holdout]) for tree in trees)
    slope, intercept = platt_scaling(margins, labels[is_holdout])
    probs, pii_types, labels = (
        logistic(slope * margins + intercept),
        pii_types[is_holdout],
        labels[is_holdout],
    )
    thresholds = {
        t: _best_threshold(probs[pii_types == t], labels[pii_types == t])
        for t in PII_TYPES
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def _best_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the best held-out F-score, breaking ties by closeness to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predictions = probs >= threshold
        denominator = RECALL_WEIGHT**2 * labels.sum() + predictions.sum()
        return labels[predictions].sum() / max(denominator, 1), -abs(threshold - 0.5)

    return max((step / 20 for step in range(2, 19)), key=score_threshold)


def detect_pii_spans(text: Column, detector: PiiDetector) -> Column:
    """Return the PII spans in `text` as an array of (start, end, kind, strict, probability).

    Offsets are zero-based code points, end exclusive. Valid strict-pattern matches are always
    included with probability 1. Model-scored candidates are included if they meet their threshold
    and are not contained in another span; for identical ranges, the most probable is kept. Spans
    are sorted by start offset, then by type in `PII_TYPES` order.

    Null or empty text yields no spans, and long text is never truncated. The result depends only
    on the text, so duplicate rows get the same spans.
    """
    thresholds = nested_literal(dict(detector.thresholds), "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        strict_score = when(candidate["strict"], is_valid(candidate).cast("double"))
        fields = [
            candidate[name].alias(name) for name in ("start", "end", "kind", "strict")
        ]
        probability = strict_score.otherwise(detector.probability(candidate))
        return struct(*fields, probability.alias("probability"))

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            exclusive_scan(spans["end"], greatest),
            lambda prev_max_ends: F.filter(
                spans, lambda s, i: s["strict"] | (s["end"] > prev_max_ends[i])
            ),
        )

    candidates = transform(
        find_candidates(coalesce(text, lit("")), STRICT_PATTERNS + LOOSE_PATTERNS),
        score_candidate,
    )
    accepted_spans = F.filter(
        candidates, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    sorted_spans = _sort_spans(
        accepted_spans,
        lambda s: [s["start"], -s["end"], ~s["strict"], -s["probability"]],
    )
    type_order = lit(list(PII_TYPES))
    return _sort_spans(
        let(sorted_spans, drop_nested_spans),
        lambda s: [s["start"], array_position(type_order, s["kind"])],
    )


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*key_fn(span)), span.alias("span"))
    )
    return sort_array(keyed)["span"]


def redact_text(text: Column, spans: Column) -> Column:
    """Replace each span from `detect_pii_spans` with a placeholder for its type, e.g. `[EMAIL]`.

    Overlapping spans are fully redacted. Null text and text without spans are returned unchanged.
    """

    def replace_spans(bound_spans: Column, chunks: Column) -> Column:
        def build_segment(span: Column, prev_max_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = _chunked_substring(
                chunks, prev_max_end, greatest(span["start"], prev_max_end)
            )
            return when(span["end"] > prev_max_end, concat(prefix, placeholder))

        segments = zip_with(
            bound_spans, exclusive_scan(bound_spans["end"], greatest), build_segment
        )
        return concat_ws("", segments, substr(text, array_max(bound_spans["end"]) + 1))

    def apply_redaction(bound_spans: Column) -> Column:
        chunks = find_all_matches(text, f"(?s).{{1,{_CHUNK_CHARS}}}")
        redacted = let(
            chunks, lambda bound_chunks: replace_spans(bound_spans, bound_chunks)
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, apply_redaction)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text. Plain `substr` would rescan the text for each span."""
    first_chunk = (start / _CHUNK_CHARS).cast("int")
    last_chunk = (end / _CHUNK_CHARS).cast("int")
    covering_text = concat_ws(
        "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
    )
    return substr(covering_text, start % _CHUNK_CHARS + 1, end - start)


def redact_documents(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact PII in the `text` column, preserving all rows and all other columns of any name."""
    text = col("text")
    return docs.withColumn("text", redact_text(text, detect_pii_spans(text, detector)))
