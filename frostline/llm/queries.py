"""Queries that run each text operator with production settings on a data directory's tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from frostline.llm.decontamination import contamination_report
from frostline.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from frostline.llm.language_model import score_texts
from frostline.llm.licenses import scan_licenses
from frostline.llm.mixing import MixtureConfig, mix_sources
from frostline.llm.pii.candidates import STRICT_PATTERNS
from frostline.llm.pii.detector import fit_detector, detect_pii_spans
from frostline.llm.pii.examples import generate_synthetic_examples
from frostline.llm.quality_classifier import fit_knn_model, quality_score
from frostline.llm.quality_rules import COUNT_COLUMNS, evaluate_quality_rules
from frostline.llm.tables import BENCHMARK, DOCUMENTS, LABELS

# Minimum score for the classifier to accept a document.
QUALITY_THRESHOLD = 0.7

_SOURCES_BY_DOMAIN = {"web": range(10), "news": range(10, 16), "books": range(16, 20)}
TRAINING_MIX = MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, sources in _SOURCES_BY_DOMAIN.items()
        for n in sources
    },
    weights={
        "domain": {"web": 5, "news": 3, "books": 2},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture manifest, with one row per sampled occurrence of a document."""
    mixed = mix_sources(DOCUMENTS.read(spark, data_dir), TRAINING_MIX)
    return mixed.drop("text", "n_chars")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document and their most restrictive terms."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on an 80% split."""
    scores = score_texts(DOCUMENTS.read(spark, data_dir), train_on=~_in_fold(5, 1))
    return scores.select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, threshold=Fraction(85, 100))
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir), similarity)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and adaptive rules."""
    results = evaluate_quality_rules(DOCUMENTS.read(spark, data_dir))
    return results.select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def fit_quality_scorer(spark: SparkSession, data_dir: str) -> Column:
    """Fit the quality classifier on 75% of the labels and return an expression scoring `text`."""
    labels = LABELS.read(spark, data_dir).filter(~_in_fold(4, 2))
    model = fit_knn_model(
        DOCUMENTS.read(spark, data_dir),
        labels.select("doc_id", col("quality").alias("label")),
    )
    return quality_score(spark, model, "text")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        _in_fold(4, 2).alias("held_out"),
        fit_quality_scorer(spark, data_dir).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and which one."""
    return contamination_report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the strict-pattern spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_strict(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    spans = detect_pii_spans(
        col("text"), fit_detector(generate_synthetic_examples(spark))
    )
    detections = DOCUMENTS.read(spark, data_dir).select("doc_id", spans.alias("found"))
    strict_spans = F.filter("found", lambda span: span["strict"])
    return detections.select(
        "doc_id",
        *(
            count_strict(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in STRICT_PATTERNS
        ),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
