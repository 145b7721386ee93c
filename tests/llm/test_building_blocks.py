"""Test word hashing, packing, alignment and connected components against naive implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from frostline.llm import alignment, blocks
from frostline.llm.components import connected_components
from frostline.llm.expressions import exclusive_scan
from frostline.llm.words import tokenize_and_hash, text_slices
from frostline.sources.scratch import scratch_tables
from frostline.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words_of,
)

TEXTS = st.lists(st.none() | st.text("aA bé🚚\x00\n\r\x0e", max_size=60), max_size=6)
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_match(texts, ngram_size):
    hashes, _, row_indices = tokenize_and_hash(
        pa.array(["cut off", *texts], pa.string())[1:]
    ).ngrams(ngram_size)
    expected = [
        (row, tuple(words[start : start + ngram_size]))
        for row, words in enumerate(map(words_of, texts))
        for start in range(len(words) - ngram_size + 1)
    ]
    assert row_indices.tolist() == [row for row, _ in expected]
    pairs = {
        (value, ngram)
        for value, (_, ngram) in zip(hashes.tolist(), expected, strict=True)
    }
    assert (
        len(pairs) == len(set(hashes.tolist())) == len({ngram for _, ngram in expected})
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * index + "b" + "a" * (40 - index) for index in range(41)]
    assert len(
        set(tokenize_and_hash(pa.array([" ".join(words)])).hashes.tolist())
    ) == len(words)


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 3_000_000, None, *["y" * 400_000] * 7])
    covered = [
        row for row_slice in text_slices(texts) for row in range(len(texts))[row_slice]
    ]
    assert covered == list(range(len(texts)))


@hypothesis_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(values):
    assert blocks.unpack(blocks.pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("n_words", [0, 10**6, 5 * 10**9, 10**11, 2 * 10**13, 10**15])
def test_route_respects_max_shard_size_and_min_row_size(n_words):
    route = blocks.Route.of(n_words, entries_per_word=1)
    assert n_words / route.n_shards <= blocks.SHARD_KEYS
    assert blocks.BLOCK_WORDS / route.fan_out >= blocks.ROW_KEYS


@pytest.mark.parametrize(
    ("row_keys", "route"),
    [(128, (11, 11, 1)), (250_000, (16, 4, 4)), (300_000, (27, 3, 9))],
    ids=["direct", "one relay", "two relays"],
)
def test_global_aggregates_cover_all_blocks_and_shards(
    spark, monkeypatch, row_keys, route
):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 300)
    monkeypatch.setattr(blocks, "ROW_KEYS", row_keys)
    assert blocks.Route.of(3020, entries_per_word=1) == route
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 100) for seed in range(30))]
    with scratch_tables(spark, "totals") as store:
        actual = blocks.map_with_global_aggregates(
            blocks.build_word_blocks(
                create_documents_df(spark, texts, 9).select("doc_id", "text"), store
            ),
            store,
            entries=lambda block: (
                block.words.hashes,
                np.ones(block.words.bounds[-1], np.int64),
            ),
            entries_per_word=1,
            combine=np.add,
            finish=lambda block, totals: pa.table(
                {
                    "doc_id": block.column("doc_id"),
                    "counts": pa.ListArray.from_arrays(block.words.bounds, totals),
                }
            ),
            schema="doc_id bigint, counts array<bigint>",
        ).collect()
    word_counts = Counter(word for text in texts for word in words_of(text))
    assert dict(actual) == {
        i: [word_counts[w] for w in words_of(t)] for i, t in enumerate(texts)
    }


@hypothesis_settings
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_full_scoring_matrix(query, text):
    matrix = np.zeros((len(query) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(query), len(text)):
        diagonal = matrix[i, j] + (
            alignment.MATCH if query[i] == text[j] else alignment.MISMATCH
        )
        matrix[i + 1, j + 1] = max(
            0, diagonal, max(matrix[i, j + 1], matrix[i + 1, j]) + alignment.GAP
        )
    score, end = alignment.smith_waterman(np.array(query), np.array(text))
    assert score == matrix.max() == matrix[:, end].max()


def test_edit_distance_and_extension():
    assert alignment.edit_distance("kitten", "sitting") == 3
    assert alignment.edit_distance("", "abc") == 3
    assert alignment.extension("xabcqq", "yzabcrr") == (4, 5, 2)
    assert alignment.extension("xya", "uva") == (0, 0, 0)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 60), st.integers(1, 9)), max_size=7
    )
)
def test_first_chain_matches_brute_force_optimum(anchor_specs):
    anchors, start = [], 0
    for gap, source_start, core_length in anchor_specs:
        anchors.append(
            alignment.Anchor(start + gap, source_start, core_length + 2, core_length)
        )
        start += gap + core_length

    def score_chain(chain):
        if any(a.source_start + a.core > b.source_start for a, b in pairwise(chain)):
            return -np.inf
        total_gap = sum(
            b.start - a.end + b.source_start - a.source_end for a, b in pairwise(chain)
        )
        return (
            sum(anchor.length for anchor in chain)
            - alignment.CHAIN_GAP_COST * total_gap
        )

    chains = list(alignment.extend_alignment(anchors))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    subsets = (subset for size in range(8) for subset in combinations(anchors, size))
    assert score_chain(chains[0] if chains else []) == max(map(score_chain, subsets))


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edge_rows = [
        *pairwise(path),
        *((500, n) for n in range(100, 400)),
        (7000, 7000),
        (500, 100),
    ]
    with scratch_tables(spark, "components") as store:
        edges = create_literal_df(spark, edge_rows, "node bigint, other bigint")
        roots = connected_components(edges, store).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, -20) for node in range(-19, 20)),
        *((node, 100) for node in [*range(101, 400), 500]),
    ]


def test_exclusive_scan_computes_prefix_sums_for_varying_lengths(spark):
    arrays = spark.range(40).select(
        F.slice(lit(list(range(3, 99, 2))), 1, "id").alias("values")
    )
    result = arrays.select("values", exclusive_scan(col("values"), lambda a, b: a + b))
    for values, prefix_sums in result.collect():
        assert prefix_sums == list(accumulate(values, initial=0))[:-1]
