"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets with a similarity of at least `t` must share a shingle among the first
`size - ceil(t * size) + 1` of each, under *any* global ordering of the shingles. Only pairs that
pass this filter under every configured ordering are verified (Rong et al., 2013). Each ordering
sorts rare shingles first, by the magnitude of their exact document frequency, and breaks ties with
a different hash.

All pairwise work happens inside tasks:

- Documents whose prefix contains only shingles unique to that document are pruned up front.
- Identical sets are deduplicated into one set with a copy count.
- Similar sets are grouped into *bundles* of bounded size; a large cluster spans many bundles.
- Bundles that share a prefix shingle form a *tile*, whose pairs a task filters and verifies with
  matrix operations. It emits a count and one edge per set, enough to preserve connected components.
- The *core* of a large cluster is verified in bulk: its sets are so close to the cluster's
  consensus set that every pair provably matches. Its bundles are compared with all neighbouring
  bundles outside the core, but not with each other.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from frostline.llm.blocks import Block, map_with_global_aggregates, build_word_blocks
from frostline.llm.components import connected_components
from frostline.llm.rows import mark_possible_matches, wrap_row
from frostline.llm.words import (
    Words,
    bit_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_starts,
    mix64,
    window_hashes,
)
from frostline.operators.ranking import asc_nulls_last, first_per_group
from frostline.sources.scratch import Materializer, materialize, scratch_tables

BUNDLE_SETS = 256
SHINGLES_PER_BUCKET = 200_000
_MATRIX_COLUMNS = 4096

_SET_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "anchor": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)
_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, anchor bigint, "
    "shingles array<bigint>, prefixes array<array<bigint>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. `orders` affects performance only, not results."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    orders: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.orders < 1:
            raise ValueError(
                "Need a threshold in (0, 1], and at least one word and one order."
            )

    def reached(self, part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Return whether `part / whole` is at least the threshold, using exact arithmetic."""
        return part * self.threshold.denominator >= whole * self.threshold.numerator


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster `docs` (doc_id, text) by Jaccard similarity, returning one row per input row.

    The columns are `doc_id`, `n_shingles` (distinct shingle count), `component_id` (the minimum id
    in the connected component) and `n_links` (the number of rows it matches). The threshold is
    inclusive.

    Only A to Z are lowercased, and texts are never truncated. A text shorter than the shingle width
    is a single shingle; a null text or one without words has no shingles and matches nothing.
    Duplicate rows count as copies of each other. Identical sets are identified by their minimum id,
    so two different sets with the same minimum id share a component. A row with a null id matches
    nothing and has a null component. Other columns are ignored. Empty input gives empty output.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        sets = store(_build_shingle_sets(docs, config, store))
        candidates = sets.filter(col("digest").isNotNull())
        distinct_sets = _group_identical_sets(candidates, config, store)
        tiles = _tiles(
            store(_bucket_by_anchor(candidates, distinct_sets, store)), store
        )
        verified_edges = tiles.mapInArrow(
            lambda batches: _join_tiles(batches, config),
            "digest binary, node bigint, other bigint, partners bigint",
        )
        edges = store(verified_edges.union(_build_core_edges(distinct_sets, store)))
        match_counts = edges.groupBy("digest").agg(F.sum("partners").alias("partners"))
        roots = connected_components(edges.select("node", "other"), store)
        clusters = (
            distinct_sets.join(match_counts, "digest", "left")
            .join(roots, "node", "left")
            .select(
                "digest",
                coalesce("root", "node").alias("component_id"),
                (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
            )
        )
        members = candidates.select("digest", "doc_id", "n_shingles").join(
            store(clusters), "digest"
        )
        pruned = sets.filter(col("digest").isNull())
        singletons = pruned.select(
            "doc_id", "n_shingles", col("doc_id").alias("own"), lit(0)
        )
        return materialize(members.drop("digest").union(singletons), "groups")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each `cluster_near_duplicates` cluster, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    all kept. Only texts whose id may be a near duplicate's or may be non-unique are shuffled.
    """
    clusters = cluster_near_duplicates(docs, config)
    ids_to_drop = clusters.filter(col("doc_id") != col("component_id")).select("doc_id")
    non_unique_ids = (
        clusters.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("bigint"), wrap_row())
    marked = mark_possible_matches(rows, ids_to_drop.union(non_unique_ids), "doc_id")
    is_candidate = col("possible") & col("doc_id").isNotNull()
    representatives = marked.filter(is_candidate).join(
        ids_to_drop, "doc_id", "left_anti"
    )
    deduplicated = first_per_group(
        representatives, ["doc_id"], asc_nulls_last("row.text")
    )
    return (
        marked.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def _build_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Compute each row's set size and, for match candidates, its shared shingles and prefixes."""

    def emit_shingle_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _distinct_shingles(block.words, config.shingle_words)
        return shingles, np.ones(len(shingles), np.int8)

    return map_with_global_aggregates(
        build_word_blocks(docs.select(col("doc_id").cast("bigint"), "text"), store),
        store,
        entries=emit_shingle_counts,
        entries_per_word=1,
        combine=np.add,
        finish=lambda block, frequencies: _build_set_signatures(
            block, frequencies, config
        ),
        schema=_SETS_SCHEMA,
    )


def _distinct_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingles, concatenated, and their document indices."""
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = ranges(words.bounds[:-1], counts)
    doc_indices = lengths_to_segment_ids(counts)
    shingles = np.empty(len(starts), np.uint64)
    is_full_width = widths[doc_indices] == width
    shingles[is_full_width] = window_hashes(words.hashes, width)[starts[is_full_width]]
    offsets = lengths_to_offsets(counts)
    for short_width in range(1, width):
        short_docs = np.flatnonzero(widths == short_width)
        sequences = words.hashes[ranges(words.bounds[short_docs], widths[short_docs])]
        shingles[offsets[short_docs]] = window_hashes(sequences, short_width)[
            ::short_width
        ]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct = run_starts(shingles, doc_indices)
    return shingles[distinct], doc_indices[distinct]


def _build_set_signatures(
    block: Block, frequencies: np.ndarray, config: SimilarityConfig
) -> pa.Table:
    shingles, doc_indices = _distinct_shingles(block.words, config.shingle_words)
    ids = block.rows.field("doc_id")
    sizes = np.bincount(doc_indices, minlength=len(ids))
    shared_counts = np.bincount(doc_indices[frequencies > 1], minlength=len(ids))
    has_id = ids.is_valid().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(sizes)
    signatures = [None] * len(ids)
    for row in np.flatnonzero(
        has_id & (sizes > 0) & config.reached(shared_counts, sizes)
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        signatures[row] = _build_set_signature(
            shingles[doc_slice], frequencies[doc_slice], config
        )
    columns = dict(
        zip(_SET_TYPE.names, pa.array(signatures, _SET_TYPE).flatten(), strict=True)
    )
    return pa.table({"doc_id": ids, "n_shingles": sizes, **columns})


def _build_set_signature(
    shingles: np.ndarray, frequencies: np.ndarray, config: SimilarityConfig
) -> dict:
    """Compute a set's digest, anchor, shared shingles and prefixes.

    Shingles unique to this set sort first in every ordering, so they do not need to be stored.

    The anchor is a MinHash of the set's mid-frequency shingles, which excludes rare edits and
    common boilerplate. Near duplicates usually share it, and only performance depends on that.
    """
    shared = shingles[frequencies > 1]
    magnitudes = bit_lengths(frequencies[frequencies > 1] - 1)
    prefix_length = len(shared) - math.ceil(config.threshold * len(shingles)) + 1
    orderings = [
        np.lexsort((mix64(shared + np.uint64(seed)), magnitudes))
        for seed in range(config.orders)
    ]
    signed = shared.view(np.int64)
    return {
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
        "anchor": signed[
            magnitudes == magnitudes[orderings[0][len(shared) // 2]]
        ].min(),
        "shingles": signed,
        "prefixes": [signed[ordering[:prefix_length]] for ordering in orderings],
    }


def _group_identical_sets(
    candidates: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return each distinct set's minimum id, copy count and `core`.

    A non-null `core` also replaces the set's anchor.
    """
    distinct_sets = store(
        candidates.groupBy("digest", "anchor", "n_shingles").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    hot_anchors = store(_find_hot_anchors(distinct_sets))
    if hot_anchors.isEmpty():
        return distinct_sets.withColumn("core", lit(None).cast("bigint"))
    with_cores = distinct_sets.join(
        _assign_cores(candidates, hot_anchors, config, store), "digest", "left"
    )
    return store(with_cores.withColumn("anchor", coalesce("core", "anchor")))


def _find_hot_anchors(distinct_sets: DataFrame) -> DataFrame:
    """Find anchors that span multiple bundles, with their bundle (`spread`) and document counts."""
    bundles_needed = greatest(
        count("*") / BUNDLE_SETS, F.sum("n_shingles") / SHINGLES_PER_BUCKET
    )
    aggregates = [
        ceil(bundles_needed).alias("spread"),
        F.sum("copies").alias("documents"),
    ]
    return distinct_sets.groupBy("anchor").agg(*aggregates).filter(col("spread") > 1)


def _assign_cores(
    candidates: DataFrame,
    hot_anchors: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return (digest, core) for the sets that are close to a hot anchor's consensus set.

    A consensus set contains the shingles found in more than half of the anchor's documents, so it
    is at most twice their mean size. If it has c shingles, and two sets are missing r1 and r2 of
    them and have x1 and x2 extra, their similarity is at least (c - r1 - r2) / (c + x1 + x2). This
    is at least t whenever both satisfy 2 * (r + t * x) <= (1 - t) * c.

    Each set is compared with the consensus in which its anchor has the highest support, so a near
    duplicate whose anchor was changed by an edit is still assigned to its cluster's core.
    """
    votes = candidates.join(hot_anchors, "anchor").select(
        xxhash64("anchor").alias("core"),
        "documents",
        explode("shingles").alias("shingle"),
    )
    vote_counts = votes.groupBy("core", "documents", "shingle").agg(
        count("*").alias("votes")
    )
    majority_shingles = store(vote_counts.filter(2 * col("votes") > col("documents")))
    consensus = store(
        majority_shingles.groupBy("core").agg(array_agg("shingle").alias("consensus"))
    )
    best_core = max_by("core", struct("votes", "core")).alias("core")
    anchor_to_core = store(
        majority_shingles.groupBy(col("shingle").alias("anchor")).agg(best_core)
    )

    with_consensus = candidates.join(anchor_to_core, "anchor").join(consensus, "core")
    overlap = size(array_intersect("shingles", "consensus")).cast("bigint")
    consensus_size = size("consensus").cast("bigint")
    num, denom = config.threshold.as_integer_ratio()
    distance = (
        denom * consensus_size + num * col("n_shingles") - (denom + num) * overlap
    )
    return (
        with_consensus.filter(2 * distance <= (denom - num) * consensus_size)
        .select("digest", "core")
        .distinct()
    )


def _build_core_edges(distinct_sets: DataFrame, store: Materializer) -> DataFrame:
    """Link each set to its core's minimum node, counting the other sets' documents as matches."""
    members = distinct_sets.filter(col("core").isNotNull())
    totals = members.groupBy("core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("documents")
    )
    match_count = (col("documents") - col("copies")).alias("partners")
    return members.join(store(totals), "core").select(
        "digest", "node", "other", match_count
    )


def _bucket_by_anchor(
    candidates: DataFrame, distinct_sets: DataFrame, store: Materializer
) -> DataFrame:
    """Group distinct sets into bundles by anchor, salting hot anchors across multiple bundles."""
    bundle_id = xxhash64("anchor", pmod(xxhash64("digest"), coalesce("spread", lit(1))))
    hot_anchors = store(_find_hot_anchors(distinct_sets))
    assignments = distinct_sets.join(hot_anchors, "anchor", "left").withColumn(
        "bundle", bundle_id
    )
    signatures = candidates.select("digest", "shingles", "prefixes").dropDuplicates(
        ["digest"]
    )
    member = struct("digest", "node", "copies", "n_shingles", "shingles", "prefixes")
    grouped = signatures.join(assignments, "digest").groupBy("bundle", "core")
    return grouped.agg(array_agg(member).alias("sets"))


def _tiles(bundles: DataFrame, store: Materializer) -> DataFrame:
    """Pair each bundle with itself and with bundles sharing a prefix shingle in the first ordering.

    Tiles within a core are never generated: each bundle is first joined to the other groups that
    contain a shingle (`party`: a whole core or a non-core bundle), and only then to their bundles.
    """
    first_prefixes = flatten(transform("sets.prefixes", lambda prefixes: prefixes[0]))
    shingle = explode(array_distinct(first_prefixes)).alias("shingle")
    postings = bundles.select(
        coalesce("core", "bundle").alias("party"), "bundle", shingle
    )
    other_postings = postings.toDF("other_party", "other", "shingle")
    bundle_pairs = store(
        postings.join(store(other_postings.drop("other").distinct()), "shingle")
        .filter(col("party") < col("other_party"))
        .join(other_postings, ["other_party", "shingle"])
        .select("bundle", "other")
        .distinct()
    )
    contents = bundles.select("bundle", "sets")
    cross_tiles = bundle_pairs.join(contents, "bundle").join(
        contents.toDF("other", "other_sets"), "other"
    )
    self_tiles = bundles.filter(col("core").isNull() & (size("sets") > 1))
    return cross_tiles.select("sets", "other_sets").union(
        self_tiles.select("sets", lit(None))
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_batches = [
            edges
            for sets, other_sets in zip(batch["sets"], batch["other_sets"], strict=True)
            for edges in _join_tile(sets.values, other_sets.values, config)
        ]
        if edge_batches:
            yield pa.concat_batches(edge_batches)


def _join_tile(
    left: pa.StructArray, right: pa.StructArray | None, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each matched set's match count and minimum reachable node within a tile."""
    sides = (left, left if right is None else right)
    adjacency = _find_similar_pairs(*sides, config)
    if not adjacency.any():
        return
    min_labels = _propagate_min_labels(
        adjacency, *(side.field("node").to_numpy() for side in sides)
    )
    for index, matches in enumerate(
        [adjacency] if right is None else [adjacency, adjacency.T]
    ):
        match_counts = matches @ sides[1 - index].field("copies").to_numpy()
        columns = {
            "digest": sides[index].field("digest"),
            "node": sides[index].field("node"),
            "other": np.minimum(*min_labels) if right is None else min_labels[index],
            "partners": match_counts,
        }
        yield pa.record_batch(columns).filter(match_counts > 0)


def _find_similar_pairs(
    left: pa.StructArray, right: pa.StructArray, config: SimilarityConfig
) -> np.ndarray:
    """Apply the size filter and each ordering's prefix filter, then verify the remaining pairs."""
    a = left.field("n_shingles").to_numpy()[:, None]
    b = right.field("n_shingles").to_numpy()
    pairs = config.reached(np.minimum(a, b), np.maximum(a, b))
    if left is right:
        np.fill_diagonal(pairs, False)
    for ordering in range(config.orders):
        prefixes = (
            pc.list_element(side.field("prefixes"), ordering) for side in (left, right)
        )
        pairs &= _intersection_sizes(*prefixes) > 0
        if not pairs.any():
            return pairs
    rows = np.flatnonzero(pairs.any(axis=1))
    columns = np.flatnonzero(pairs.any(axis=0))
    overlap = _intersection_sizes(
        left.field("shingles").take(rows), right.field("shingles").take(columns)
    )
    pairs[np.ix_(rows, columns)] &= config.reached(
        overlap, a[rows] + b[columns] - overlap
    )
    return pairs


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets."""
    common = np.intersect1d(
        *(pc.unique(sets.flatten()) for sets in (left, right)), True
    )
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        shingles = pa.array(common[start : start + _MATRIX_COLUMNS])
        sizes += (
            _incidence_matrix(left, shingles) @ _incidence_matrix(right, shingles).T
        ).astype(np.int64)
    return sizes


def _incidence_matrix(sets: pa.ListArray, shingles: pa.Array) -> np.ndarray:
    """Build a binary membership matrix with one row per set and one column per shingle."""
    columns = pc.index_in(sets.flatten(), shingles).fill_null(len(shingles)).to_numpy()
    matrix = np.zeros((len(sets), len(shingles) + 1), np.float32)
    matrix[lengths_to_segment_ids(sets.value_lengths().to_numpy()), columns] = 1
    return matrix[:, :-1]


def _propagate_min_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate minimum labels between adjacent rows and columns until convergence."""
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], columns).min(axis=0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, rows[:, None]).min(axis=1)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
