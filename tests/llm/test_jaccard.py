"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import pytest

from frostline.llm import blocks, jaccard
from frostline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from frostline.llm.queries import near_duplicate_groups
from frostline.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    query_documents,
    generate_text,
    words_of,
)
from tests.support import collect_records


def brute_force_clusters(texts, similarity):
    shingle_size = similarity.shingle_words
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and len(a & b) >= similarity.threshold * len(a | b)
        ]
        for a in shingle_sets
    ]
    roots, previous = list(range(len(texts))), None
    while roots != previous:
        previous, roots = roots, [
            min(roots[j] for j in [i, *neighbours[i]]) for i in range(len(roots))
        ]
    return [
        (i, len(shingle_sets[i]), roots[i], len(set(neighbours[i]) - {i}))
        for i in range(len(texts))
    ]


def generate_near_duplicate_texts():
    """Generate duplicates, a large cluster, a transitive chain and texts with shared boilerplate."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "a b a b a b a b a b",
        "a b a b a b a",
    ]
    texts += [
        " ".join(apply_random_edits(generate_words(0, 120), seed % 5, seed))
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_words(1, 200)[start : start + 80])
        for start in range(0, 100, 5)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(10, 60)
    ]
    return texts[::-1]


@pytest.mark.parametrize(
    ("similarity", "bundle_sets"),
    [
        (SimilarityConfig(), 256),
        (SimilarityConfig(4, Fraction(85, 100)), 7),
        (SimilarityConfig(1, Fraction(1, 2), orders=1), 20),
    ],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, bundle_sets
):
    monkeypatch.setattr(jaccard, "BUNDLE_SETS", bundle_sets)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 5000)
    texts = generate_near_duplicate_texts()
    rows = cluster_near_duplicates(
        create_documents_df(spark, texts), similarity
    ).collect()
    assert sorted(map(tuple, rows)) == brute_force_clusters(texts, similarity)


def test_large_dense_cluster_generates_no_tiles(spark, monkeypatch):
    def tiles_spy(bundles, store):
        tiles_df = original_tiles(bundles, store)
        tile_counts.append(tiles_df.count())
        return tiles_df

    tile_counts, original_tiles = [], jaccard._tiles
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    texts = [
        " ".join(apply_random_edits(generate_words(7, 200), 2, seed))
        for seed in range(3000)
    ]
    rows = cluster_near_duplicates(create_documents_df(spark, texts)).collect()
    assert [row[2:] for row in rows] == [(0, 2999)] * 3000
    assert tile_counts == [0]


def test_sets_around_core_boundary_match_brute_force(spark, monkeypatch):
    def generate_variant(seed):
        n_removed, n_added = divmod(seed % 42, 7)
        word_ids = random.Random(seed).sample(range(40), 40 - n_removed)
        return " ".join(
            [
                *(f"w{word_id}" for word_id in word_ids),
                *(f"x{seed}-{n}" for n in range(n_added)),
            ]
        )

    monkeypatch.setattr(jaccard, "BUNDLE_SETS", 9)
    texts = [generate_variant(seed) for seed in range(168)]
    similarity = SimilarityConfig(shingle_words=1)
    rows = cluster_near_duplicates(
        create_documents_df(spark, texts), similarity
    ).collect()
    assert sorted(map(tuple, rows)) == brute_force_clusters(texts, similarity)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = generate_text(3, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:17]),
        " ".join(words[4:]),
        long_text,
        f"{long_text} more",
        f"{long_text} {' '.join(f'tail{i}' for i in range(5000))}",
    ]
    rows = (
        cluster_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(1, 0.85)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(4, 100)
    rows = [(3, text), (3, text), (9, text.upper()), (None, text), (5, None), (6, None)]
    deduplicated_rows = (
        drop_near_duplicates(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated_rows] == [None, 3, 5, 6]


def test_sets_with_same_min_doc_id_share_a_component(spark):
    rows = [
        (1, generate_text(5, 50)),
        (2, generate_text(5, 50)),
        (1, generate_text(6, 50)),
        (3, generate_text(6, 50)),
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, [*rows, (None, generate_text(5, 50))])
    ).orderBy("doc_id")
    assert [row[2:] for row in clusters_df.collect()] == [(None, 0), *[(1, 1)] * 4]


def test_sample_clusters_match_sql(spark, sample_dir):
    clusters_df = near_duplicate_groups(spark, sample_dir).orderBy("doc_id")
    assert collect_records(clusters_df) == query_documents(
        sample_dir, NEAR_DUPLICATE_GROUPS
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
