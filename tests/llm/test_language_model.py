"""Test deleted interpolation against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from frostline.llm import blocks
from frostline.llm.language_model import (
    LEVELS_PER_OCTAVE,
    fit_mixture_weights,
    score_texts,
)
from frostline.llm.queries import language_model_scores
from frostline.llm.sql import UNIGRAM_SCORES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    words_of,
)
from tests.support import collect_records


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(5, 60)):
        word_ids.append(
            sum(word_ids[-2:]) % 7 if rng.random() < 0.7 else rng.randrange(30)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def ngrams(text, order):
    tokens = [*[" start"] * (order - 1), *words_of(text), " end"]
    ends = range(order, len(tokens) + 1)
    return [[tuple(tokens[end - k : end]) for k in range(1, order + 1)] for end in ends]


def compute_token_estimates(text, train_texts, order):
    """Yield each token's context-count bucket and its probability estimate per n-gram order."""
    ngram_counts = Counter(
        gram
        for train_text in train_texts
        for grams in ngrams(train_text, order)
        for gram in grams
    )
    context_counts = Counter()
    for gram, count in ngram_counts.items():
        context_counts[gram[:-1]] += count
    for grams in ngrams(text, order):
        counts_by_order = [context_counts[gram[:-1]] for gram in grams]
        bucket = tuple((count.bit_length() + 1) // 2 for count in counts_by_order[1:])
        yield bucket, [
            ngram_counts[gram] / max(context_counts[gram[:-1]], 1) for gram in grams
        ]


def reference_scores(texts, train_texts, order):
    uniform_prob = 1 / (
        len({word for text in train_texts for word in words_of(text)}) + 2
    )
    held_out = defaultdict(list)
    for index, text in enumerate(train_texts):
        for bucket, estimates in compute_token_estimates(
            text, train_texts[:index] + train_texts[index + 1 :], order
        ):
            levels = [p and round(LEVELS_PER_OCTAVE * math.log2(p)) for p in estimates]
            quantised = [
                p and 2 ** (n / LEVELS_PER_OCTAVE) for p, n in zip(estimates, levels)
            ]
            held_out[bucket].append([uniform_prob, *quantised])

    def fit_bucket_weights(bucket):
        rows = np.array(held_out[bucket]).reshape(-1, order + 1)
        return fit_mixture_weights(
            rows, np.ones(len(rows)), np.array([1, 1, *map(bool, bucket)])
        )

    token_estimates = [
        list(compute_token_estimates(text, train_texts, order)) for text in texts
    ]
    weights = {
        bucket: fit_bucket_weights(bucket)
        for bucket in {b for tokens in token_estimates for b, _ in tokens}
    }
    return [
        sum(math.log10(weights[b] @ [uniform_prob, *p]) for b, p in tokens)
        for tokens in token_estimates
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 1000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(seed % 35) for seed in range(40)),
    ]
    scored_df = score_texts(
        create_documents_df(spark, texts), col("doc_id") % 3 > 0, order
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3]
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        reference_scores(texts, train_texts, order), rel=1e-6
    )


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8], [0.0, 0.0, 0.0]]).T
    token_counts = 1e6 * components @ [0.25, 0.75, 0]
    weights = fit_mixture_weights(components, token_counts, np.array([1, 1, 0]))
    assert weights == pytest.approx([0.25, 0.75, 0], abs=1e-4)


def test_text_probabilities_sum_to_one(spark):
    train_texts, sequences, texts = ["", "", "", "a", "a", "a a"] * 20, [""], [""]
    for _ in range(9):
        sequences = [f"{text} {word}" for text in sequences for word in ("a", "unseen")]
        texts += sequences
    scored_df = score_texts(
        create_documents_df(spark, train_texts + texts),
        col("doc_id") < len(train_texts),
    )
    total_prob = (
        scored_df.filter("NOT trained_on").agg(F.sum(F.pow(10, "score"))).first()[0]
    )
    assert 0.9999 < total_prob <= 1


def test_scores_are_zero_without_training_rows(spark):
    rows = score_texts(
        create_documents_df(spark, EDGE_CASE_TEXTS), lit(None).cast("boolean")
    ).collect()
    assert {(row.score, row.unigram_score, row.n_known) for row in rows} == {(0, 0, 0)}


def test_sample_scores_match_sql_and_beat_unigrams_on_held_out_texts(spark, sample_dir):
    rows = collect_records(language_model_scores(spark, sample_dir).orderBy("doc_id"))
    for row, expected in zip(
        rows, query_documents(sample_dir, UNIGRAM_SCORES), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-10
        )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
