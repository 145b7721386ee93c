"""Test quality rules against SQL and exact quantiles, and the classifier on held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from frostline.llm import quality_classifier, quality_rules
from frostline.llm.quality_classifier import fit_knn_model, quality_score, term_counts
from frostline.llm.quality_rules import (
    QualityRules,
    filter_by_rules,
    evaluate_quality_rules,
)
from frostline.llm.queries import quality_predictions, quality_rule_results
from frostline.llm.sql import QUALITY_COUNTS
from frostline.llm.tables import LABELS
from frostline.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    query_documents,
    generate_text,
    write_corpus,
)
from tests.support import collect_records


def generate_markup_text(seed):
    return " ".join(
        f"<{word}>" if n % 3 else word
        for n, word in enumerate(generate_words(seed, 90))
    )


def generate_repetitive_text(seed):
    return " ".join(word for word in generate_words(seed, 12) for _ in range(8))


def assert_counts_match_sql(spark, data_dir):
    results_df = (
        quality_rule_results(spark, data_dir).drop("kept", "outliers").orderBy("doc_id")
    )
    assert collect_records(results_df) == query_documents(data_dir, QUALITY_COUNTS)


def test_sample_counts_match_sql(spark, sample_dir):
    assert_counts_match_sql(spark, sample_dir)


def test_edge_case_counts_match_sql(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ["a", "A", "b", "#", " ", " ", "\n", "\r", "é"]
    random_texts = ["".join(rng.choices(alphabet, k=length)) for length in range(200)]
    unique_words = [f"w{i}" for i in range(75)]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:25],
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a a a a",
        generate_text(0, 5000),
    ]
    assert_counts_match_sql(spark, write_corpus(tmp_path, texts))


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(seed, generate_text(seed, 90), "en", "prose") for seed in range(200)]
    rows += [(seed, generate_markup_text(seed), None, None) for seed in range(200, 260)]
    rows += [
        (1000, generate_markup_text(0), "en", "prose"),
        (1001, generate_markup_text(1), "en", "rare"),
    ]
    rows += [
        (1002, generate_markup_text(2), None, "rare"),
        (1003, generate_markup_text(3), "xx", "rare"),
    ]
    rows += [
        (1004, generate_text(4, 90).upper(), "en", "prose"),
        (1005, "too short", "en", "prose"),
    ]
    docs_df = create_documents_df(spark, rows)
    rejected = {
        row.key.doc_id: row
        for row in evaluate_quality_rules(docs_df).filter("NOT kept").collect()
    }
    assert sorted(rejected) == [1000, 1001, 1003, 1004, 1005]
    assert rejected[1000].outliers == ["symbols", "word_length"]
    assert rejected[1004].outliers == ["capitals"]
    assert filter_by_rules(docs_df).count() == len(rows) - len(rejected)


def test_merged_sketches_approximate_exact_upper_quartile(spark):
    symbol_counts = [
        int(random.Random(seed).lognormvariate(6, 1)) for seed in range(999)
    ]
    counts_df = create_literal_df(
        spark, zip(symbol_counts), "n_symbols bigint"
    ).selectExpr(
        "*",
        "array('en', 's') AS group",
        "100 AS n_words",
        "500 AS word_chars",
        "1 AS n_lines",
    )
    metrics_df = counts_df.selectExpr(
        "*", "0 AS n_capitals", "0 AS n_dup_lines", "0 AS n_repeat_words"
    )
    sketches = [
        quality_rules.sketch_signals(metrics_df.filter(f"n_symbols % 2 = {n}"))
        for n in (0, 1)
    ]
    thresholds_df = quality_rules.adaptive_thresholds(
        sketches[0].union(sketches[1]), QualityRules(tolerance=0)
    )
    upper_bound = thresholds_df.filter("signal = 'symbols'").first().high
    assert upper_bound == pytest.approx(
        np.quantile(symbol_counts, 0.75, method="inverted_cdf") / 100, rel=0.01
    )


def test_rule_results_agree_with_sample_labels(spark, sample_dir):
    results_df = quality_rule_results(spark, sample_dir).join(
        LABELS.read(spark, sample_dir), "doc_id"
    )
    rows = results_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.99 * len(rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        text
        for n in range(40)
        for text in (
            generate_text(n, 90),
            generate_markup_text(n),
            generate_repetitive_text(n),
        )
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(len(texts))]
    labels += [labels[0], (None, 1), (1, None), (2, 7), (999, 1)]
    labels_df = create_literal_df(spark, labels, "doc_id bigint, label int")
    return fit_knn_model(
        create_documents_df(spark, texts), labels_df, max_examples=100, neighbours=5
    )


def test_blockwise_knn_votes_match_full_sort(model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "BLOCK_PRODUCTS", 300)
    assert len(model.labels) == 100
    counts = term_counts(
        pa.array(
            [
                f"{generate_text(n, 4 * n)} {generate_markup_text(n)}"
                for n in range(100, 140)
            ]
        )
    )
    for row, score in zip(counts, model.vote(counts), strict=True):
        similarities = model.vectors @ (np.sqrt(row) @ model.projection)
        nearest = np.argsort(similarities)[-5:]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    long_junk_text = " ".join(
        [generate_text(1, 300), *map(generate_markup_text, range(500))]
    )
    texts = [
        None,
        "",
        " \n",
        generate_text(500, 90),
        generate_markup_text(501),
        generate_repetitive_text(502),
        long_junk_text,
    ] * 2
    scored_df = create_documents_df(spark, texts).select(
        "doc_id", quality_score(spark, model, "text")
    )
    assert [score for _, score in sorted(scored_df.collect())] == [
        0,
        0,
        0,
        1,
        0,
        0,
        0,
    ] * 2


def test_all_tied_neighbours_vote_and_score_is_one_without_labels(spark):
    docs_df = create_documents_df(spark, ["the same text"] * 4)
    for labels, expected in [([(0, 1), (1, 0), (2, 0), (3, 0)], 0.25), ([], 1)]:
        labels_df = create_literal_df(spark, labels, "doc_id bigint, label int")
        score = quality_score(
            spark, fit_knn_model(docs_df, labels_df, neighbours=1), "text"
        )
        assert docs_df.select(score).first()[0] == expected


def test_predicts_held_out_sample_labels(spark, sample_dir):
    scored_df = quality_predictions(spark, sample_dir).join(
        LABELS.read(spark, sample_dir), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    for label in (0, 1):
        predictions = [row.predicted for row in rows if row.quality == label]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # The checksum-modulo split assigns IDs 5 and 7 to the held-out set.
    texts = [(doc_id, "the same text") for doc_id in (0, 5, 7)]
    data_dir = write_corpus(tmp_path, texts, labels=[(0, 1, 0), (5, 0, 0), (7, 0, 0)])
    rows = quality_predictions(spark, data_dir).orderBy("doc_id").collect()
    assert [(row.held_out, row.score) for row in rows] == [
        (False, 1),
        (True, 1),
        (True, 1),
    ]
