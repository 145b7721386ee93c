"""Document quality scoring with k-nearest neighbours and latent semantic analysis (LSA).

Each text is a bag of terms from three feature groups: hashed words, word shapes, and unigram and
bigram repeat distances. The last two generalise to out-of-vocabulary words. TF-IDF vectors for a
bounded sample of labelled texts are reduced by singular value decomposition and broadcast.
Every document is then compared with every example, in blocks and without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from frostline.llm.blocks import pack, unpack
from frostline.llm.words import (
    Words,
    bit_lengths,
    locate_words,
    lengths_to_segment_ids,
    run_starts,
    split_batches,
    tokenize_and_hash,
    text_slices,
)
from frostline.operators.ranking import asc_nulls_last, first_per_group

# Byte classes: lowercase, uppercase, digit, sentence punctuation, other ASCII, or non-ASCII.
_BYTE_TESTS = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b".,;:".__contains__,
    bytes.isascii,
)
_BYTE_CLASSES = np.array(
    [
        [*(test(bytes([byte])) for test in _BYTE_TESTS), True].index(True)
        for byte in range(256)
    ]
)
_CLASSES = len(_BYTE_TESTS) + 1
_LENGTHS = 6
_DISTANCES = 8
_WORD_TERMS = 1024
_SHAPE_TERMS = _CLASSES * _CLASSES * _LENGTHS
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _DISTANCES

# Number of similarities computed per block, and the tolerance within which two count as tied.
BLOCK_PRODUCTS = 1 << 20
TIE_TOLERANCE = 1e-9
_FIT_BATCH_ROWS = 256


@dataclass(frozen=True)
class KnnModel:
    """A k-NN model: labelled unit vectors and the projection from term counts into LSA space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean neighbour label for each row of term counts."""
        has_words = counts.any(axis=1)
        if not len(self.labels):
            return has_words.astype(np.float64)
        scores = np.full(len(counts), self.labels.mean())
        vectors = _normalize_rows(np.sqrt(counts) @ self.projection)
        k = min(self.neighbours, len(self.labels))
        block_size = max(1, BLOCK_PRODUCTS // len(self.labels))
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            row_ids, example_ids = np.nonzero(
                similarities
                >= np.maximum(kth_similarity - TIE_TOLERANCE, TIE_TOLERANCE)
            )
            weights = similarities[row_ids, example_ids]
            weight_sums = np.bincount(row_ids, weights, len(similarities))
            votes = np.bincount(
                row_ids, weights * self.labels[example_ids], len(similarities)
            )
            np.divide(
                votes,
                weight_sums,
                out=scores[start : start + block_size],
                where=weight_sums > 0,
            )
        return np.round(scores * has_words, 9)


def fit_knn_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> KnnModel:
    """Fit a k-NN model on the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, label).

    At most `max_examples` are sampled by ID hash, which bounds the data collected and broadcast.
    Null IDs, other label values and texts without words are ignored. For duplicate IDs, labels are
    averaged and the text that sorts first is used.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = sorted(
        first_per_group(labelled_docs, ["doc_id"], asc_nulls_last("text"))
        .select(xxhash64("doc_id").alias("position"), "label", "text")
        .mapInArrow(
            _count_example_terms, "position bigint, label double, counts binary"
        )
        .collect()
    )
    projection, vectors = _fit_lsa([example.counts for example in examples], dimensions)
    example_labels = np.array([example.label for example in examples])
    return KnnModel(projection, vectors, example_labels, neighbours)


def _fit_lsa(
    packed_counts: Sequence[bytes], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection onto the TF-IDF matrix's top singular vectors, and the projected rows.

    The matrix is sparse, so rows are unpacked in small blocks to limit memory use.
    """

    def iter_blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(packed_counts), _FIT_BATCH_ROWS):
            yield np.sqrt(
                [unpack(row) for row in packed_counts[start : start + _FIT_BATCH_ROWS]]
            )

    doc_freq = sum(
        (np.count_nonzero(block, axis=0) for block in iter_blocks()), np.zeros(N_TERMS)
    )
    idf = 1 + np.log((1 + len(packed_counts)) / (1 + doc_freq))
    gram = np.zeros((N_TERMS, N_TERMS))
    for block in iter_blocks():
        tfidf = _normalize_rows(block * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None]
        * eigenvectors[:, np.flatnonzero(eigenvalues > TIE_TOLERANCE)[-dimensions:]]
    )
    vectors = [_normalize_rows(block @ projection) for block in iter_blocks()]
    return projection, np.vstack([np.empty((0, projection.shape[1])), *vectors])


def quality_score(spark: SparkSession, model: KnnModel, text: Column | str) -> Column:
    """Score each text from 0 to 1, where a higher score means label 1 is more likely.

    The score depends only on the text, which is never truncated, so duplicate rows get the same
    score. All examples tied with the k-th neighbour vote. Text that is null or has no words scores
    0. Text with no similar examples gets the mean training label, or 1 if the model has no
    examples.
    """
    # Broadcast plain values, since executors without this package cannot deserialize its classes.
    broadcast_fields = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def neighbour_vote(texts: pa.Array) -> pa.Array:
        local_model = KnnModel(**broadcast_fields.value)
        scores = np.empty(len(texts))
        for row_slice in text_slices(texts):
            scores[row_slice] = local_model.vote(term_counts(texts[row_slice]))
        return pa.array(scores)

    return neighbour_vote(text)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix, with one row of `N_TERMS` counts per text."""
    words = tokenize_and_hash(texts)
    data, starts, ends, _ = locate_words(texts)
    boundary_classes = (
        _BYTE_CLASSES[data[starts]] * _CLASSES + _BYTE_CLASSES[data[ends - 1]]
    )
    shapes = (
        boundary_classes * _LENGTHS
        + np.minimum(bit_lengths(ends - starts), _LENGTHS)
        - 1
    )
    text_ids = lengths_to_segment_ids(words.lengths)
    feature_groups = [
        (text_ids, words.hashes.view(np.int64) & (_WORD_TERMS - 1), _WORD_TERMS),
        (text_ids, shapes, _SHAPE_TERMS),
        (*_ngram_repeat_distances(words, 1), _DISTANCES),
        (*_ngram_repeat_distances(words, 2), _DISTANCES),
    ]
    return np.hstack(
        [
            np.bincount(row_ids * size + term_ids, minlength=len(texts) * size).reshape(
                -1, size
            )
            for row_ids, term_ids, size in feature_groups
        ]
    )


def _ngram_repeat_distances(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and log4-bucketed distance of each n-gram repeat within a text."""
    hashes, _, text_ids = words.ngrams(width)
    # Pack the position into the low bits of each hash so one sort orders by n-gram, then position.
    position_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes.view(np.int64) << position_bits | np.arange(len(hashes))
    )
    positions = sorted_keys & ((1 << position_bits) - 1)
    repeat_indices = np.flatnonzero(
        ~run_starts(sorted_keys >> position_bits, text_ids[positions])
    )
    distances = (
        bit_lengths(positions[repeat_indices] - positions[repeat_indices - 1]) // 2
    )
    return text_ids[positions[repeat_indices]], np.minimum(distances, _DISTANCES - 1)


def _count_example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = term_counts(batch["text"])
        packed = pa.array([pack(row) for row in counts])
        yield batch.drop_columns("text").append_column("counts", packed).filter(
            counts.any(axis=1)
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), TIE_TOLERANCE)[
        :, None
    ]
    return matrix
