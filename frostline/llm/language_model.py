"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The probability of a token is a mixture of the uniform distribution and the maximum-likelihood
estimates of every order. The weights depend on the *bucket* of the context: the training counts of
its last word, its last two words and so on, binned by powers of four.

Weights are learned by expectation-maximisation on leave-one-out counts. Each training text is
removed from the counts in turn and predicted from the rest, so every training token contributes and
texts outside the training set have no effect. N-grams are never pruned.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit, shiftright

from frostline.llm.blocks import (
    Block,
    map_with_global_aggregates,
    pack,
    reduce_by_key,
    unpack,
    build_word_blocks,
)
from frostline.llm.words import (
    Words,
    bit_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    window_hashes,
)
from frostline.sources.scratch import materialize, scratch_tables

MAX_ORDER = 4
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# When fitting weights, estimates are quantised to this many levels per factor of two. Tokens with
# the same bucket and levels share one histogram *cell*, which bounds the size of the EM input.
LEVELS_PER_OCTAVE = 4

_START, _END = np.uint64(1), np.uint64(2)
_BUCKET_BITS, _LEVEL_BITS = 5, 8
_LEVEL_OF_ZERO = 2**_LEVEL_BITS - 1
_COUNTED_SCHEMA = (
    "rows array<struct<doc_id: bigint, trained_on: boolean, n_words: bigint>>, counts binary, "
    "vocabulary_share double, cells array<struct<cell: bigint, tokens: bigint>>"
)
_SCORE_SCHEMA = (
    "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, "
    "unigram_score double, score double"
)


class _TrainingSize(NamedTuple):
    texts: int
    tokens: int


def score_texts(docs: DataFrame, train_on: Column, order: int = 3) -> DataFrame:
    """Train a model on the rows of `docs` (doc_id, text) matching `train_on`, then score all rows.

    Tokens are the words, with A to Z lowercased, plus an end token. Each output row has `doc_id`,
    `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `score` (the model's log10
    probability of the text), `unigram_score` (the same for an add-one-half unigram baseline),
    `perplexity` and `train_tokens`.

    A null or empty text has only the end token, and texts are never truncated. A null `train_on` is
    treated as false. Duplicate rows are each counted and returned, ids are only passed through, and
    other columns are ignored. With no training rows every score is 0. Empty input gives empty
    output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(train_on, lit(False)).alias("trained_on"),
        "text",
    )
    with scratch_tables(docs.sparkSession, "language-model") as store:
        blocks = build_word_blocks(texts, store)
        train_rows = blocks.select(inline("rows")).filter("trained_on")
        n_texts, n_words = train_rows.agg(count("*"), F.sum("n_words")).first()
        train_size = _TrainingSize(n_texts, n_texts + (n_words or 0))
        block_counts = map_with_global_aggregates(
            blocks,
            store,
            entries=lambda block: _training_counts(block, order),
            entries_per_word=order,
            combine=np.add,
            finish=lambda block, totals: _build_block_counts(
                block, totals.reshape(order, -1), train_size
            ),
            schema=_COUNTED_SCHEMA,
        )
        block_counts = store(block_counts)
        vocab_size = round(block_counts.agg(F.sum("vocabulary_share")).first()[0] or 0)
        weights = _learn_weights(block_counts, order, vocab_size)
        scores = block_counts.select("rows", "counts").mapInArrow(
            lambda batches: _score_blocks(batches, weights, train_size, vocab_size),
            _SCORE_SCHEMA,
        )
        summary = {
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
            "train_tokens": lit(train_size.tokens).cast("bigint"),
        }
        return materialize(scores.withColumns(summary), "text-scores")


def _hash_ngrams(words: Words, order: int) -> np.ndarray:
    """Return a matrix whose row `k` holds the hash of the `(k + 1)`-gram ending at each token."""
    padded_offsets = lengths_to_offsets(words.lengths + order)
    doc_starts = padded_offsets[:-1] + order - 1
    padded = np.full(padded_offsets[-1], _START)
    padded[ranges(doc_starts, words.lengths)] = words.hashes
    padded[padded_offsets[1:] - 1] = _END
    token_positions = ranges(doc_starts, words.lengths + 1)
    return np.stack(
        [window_hashes(padded, k + 1)[token_positions - k] for k in range(order)]
    )


def _training_counts(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    train_mask = np.repeat(block.column("trained_on"), block.words.lengths + 1)
    return _hash_ngrams(block.words, order).ravel(), np.tile(train_mask, order).view(
        np.int8
    )


def _estimate_probabilities(
    counts: np.ndarray, doc_starts: np.ndarray, n_texts: int, n_tokens: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate at every order, and its context bucket.

    A token's context is the n-gram ending at the previous token, so its count is already available.
    """
    estimates = counts.astype(np.float64)
    estimates[0] /= np.maximum(n_tokens, 1)
    buckets = np.zeros(counts.shape[1], np.int64)
    for k in range(1, len(counts)):
        context_counts = np.roll(counts[k - 1], 1)
        context_counts[doc_starts] = n_texts
        estimates[k] /= np.maximum(context_counts, 1)
        buckets |= (bit_lengths(context_counts) + 1) // 2 << _BUCKET_BITS * (k - 1)
    return estimates, buckets


def _build_block_counts(
    block: Block, counts: np.ndarray, train_size: _TrainingSize
) -> pa.Table:
    """Return a block's corpus counts, vocabulary share and histogram of training-token cells."""
    train_mask = np.repeat(block.column("trained_on"), block.words.lengths + 1)
    cells, token_counts = np.unique(
        _held_out_cells(block, counts, train_mask, train_size), return_counts=True
    )
    histogram = pa.StructArray.from_arrays([cells, token_counts], ["cell", "tokens"])
    columns = {
        "rows": pa.ListArray.from_arrays([0, len(block.rows)], block.rows),
        "counts": [pack(counts)],
        # Each of a word's c occurrences contributes 1/c, so the shares sum to the vocabulary size.
        "vocabulary_share": [np.sum(1 / counts[0, train_mask])],
        "cells": pa.ListArray.from_arrays([0, len(histogram)], histogram),
    }
    return pa.table(columns)


def _held_out_cells(
    block: Block, counts: np.ndarray, train_mask: np.ndarray, train_size: _TrainingSize
) -> np.ndarray:
    """Return each training token's histogram cell, with its own text excluded from the counts."""
    lengths = (block.words.lengths + 1)[block.column("trained_on")]
    doc_indices = lengths_to_segment_ids(lengths)
    leave_one_out_counts = counts.compress(train_mask, axis=1)
    for order_counts, ngrams in zip(
        leave_one_out_counts, _hash_ngrams(block.words, len(counts)), strict=True
    ):
        keys = ngrams[train_mask] + doc_indices.view(np.uint64)
        in_doc_counts, inverse = reduce_by_key(
            keys, np.ones(len(keys), np.int8), np.add
        )[1:]
        order_counts -= in_doc_counts[inverse]
    estimates, cells = _estimate_probabilities(
        leave_one_out_counts,
        lengths_to_offsets(lengths)[:-1],
        train_size.texts - 1,
        train_size.tokens - lengths[doc_indices],
    )
    for estimate in estimates[::-1]:
        with np.errstate(divide="ignore"):
            levels = np.rint(-LEVELS_PER_OCTAVE * np.log2(estimate))
        cells = cells << _LEVEL_BITS | np.minimum(levels, _LEVEL_OF_ZERO).astype(
            np.int64
        )
    return cells


def fit_mixture_weights(
    estimates: np.ndarray, token_counts: np.ndarray, active_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by expectation-maximisation.

    Each row represents `token_counts` held-out tokens. Each column in `active_mask` gets a
    pseudocount of one, so that no active column has zero weight and no text has zero probability.
    """
    weights = active_mask / active_mask.sum()
    for _ in range(MAX_ITERATIONS):
        expected = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + active_mask
        )
        previous = weights
        weights = expected / expected.sum()
        if np.abs(weights - previous).max() < TOLERANCE:
            break
    return weights


def _learn_weights(block_counts: DataFrame, order: int, vocab_size: int) -> np.ndarray:
    """Fit one row of weights per bucket: the uniform distribution first, then each order.

    An order with an unseen context has no estimate and gets zero weight, so that the conditional
    probabilities sum to one for every context.
    """
    buckets = np.arange(2 ** (_BUCKET_BITS * (order - 1)))[:, None]
    active_mask = np.ones((len(buckets), order + 1))
    active_mask[:, 1] = vocab_size > 0
    active_mask[:, 2:] = (
        buckets >> _BUCKET_BITS * np.arange(order - 1)
    ) % 2**_BUCKET_BITS > 0

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cell")
        bucket = histogram["bucket"][0].as_py()
        cells = histogram["cell"].to_numpy()
        levels = (cells[:, None] >> _LEVEL_BITS * np.arange(order)) % 2**_LEVEL_BITS
        estimates = np.where(
            levels == _LEVEL_OF_ZERO, 0, 2 ** (-levels / LEVELS_PER_OCTAVE)
        )
        estimates = np.insert(estimates, 0, 1 / (vocab_size + 1), axis=1)
        weights = fit_mixture_weights(
            estimates, histogram["tokens"].to_numpy(), active_mask[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    fitted_weights = (
        block_counts.select(inline("cells"))
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", shiftright("cell", _LEVEL_BITS * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )
    weight_table = active_mask / active_mask.sum(axis=1, keepdims=True)
    for bucket, weights in fitted_weights.collect():
        weight_table[bucket] = weights
    return weight_table


def _score_blocks(
    batches: Iterable[pa.RecordBatch],
    weights: np.ndarray,
    train_size: _TrainingSize,
    vocab_size: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, packed_counts in zip(batch["rows"], batch["counts"], strict=True):
            n_tokens = rows.values.field("n_words").to_numpy() + 1
            doc_starts = lengths_to_offsets(n_tokens)[:-1]
            counts = unpack(packed_counts.as_py()).reshape(-1, n_tokens.sum())
            estimates, buckets = _estimate_probabilities(
                counts, doc_starts, train_size.texts, train_size.tokens
            )
            mixture_probs = weights[buckets, 0] / (vocab_size + 1)
            for k, estimate in enumerate(estimates, start=1):
                mixture_probs += weights[buckets, k] * estimate
            unigram_probs = (counts[0] + 0.5) / (
                train_size.tokens + 0.5 * (vocab_size + 1)
            )
            columns = {
                "doc_id": rows.values.field("doc_id"),
                "trained_on": rows.values.field("trained_on"),
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
                "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
            }
            yield pa.record_batch(columns)
