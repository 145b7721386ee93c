"""Compare seeded alignment with brute-force alignment of all pairs. Benchmark items are synthetic."""

import numpy as np
import pytest

from frostline.llm import decontamination
from frostline.llm.alignment import MATCH, smith_waterman
from frostline.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from frostline.llm.queries import benchmark_contamination
from frostline.llm.tables import BENCHMARK
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_document_texts,
    generate_text,
)
from tests.support import create_df

BENCHMARK_ITEMS = [generate_words(-seed, 15 + 6 * seed) for seed in range(1, 9)]


def create_benchmark_df(spark, texts):
    return create_df(spark, BENCHMARK, list(enumerate(texts)))


@pytest.mark.parametrize("filter_cells", [1, decontamination.MAX_FILTER_CELLS])
def test_edited_copy_scores_match_full_alignment(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    doc_words = [generate_words(seed, 150) for seed in range(100, 160)]
    for i, words in enumerate(doc_words[:40]):
        item = BENCHMARK_ITEMS[i % len(BENCHMARK_ITEMS)]
        words[i * 3 : i * 3] = apply_random_edits(item, i // 8 * len(item) // 20, i)
    docs_df = create_documents_df(spark, map(" ".join, doc_words))
    benchmark_df = create_benchmark_df(spark, map(" ".join, BENCHMARK_ITEMS))
    matches = {
        (row.key.doc_id, row.item_id, row.score)
        for row in find_contamination(docs_df, benchmark_df).collect()
    }
    assert len(matches) == 40
    assert matches == {
        (doc_id, item_id, score)
        for doc_id, words in enumerate(doc_words)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (score := smith_waterman(np.array(item), np.array(words))[0])
        >= MATCH * min(len(item) / 2, 13)
    }


def test_matches_in_long_document_ignoring_case_and_punctuation(spark):
    item = "Which river, of all Europe's, flows through Orléans and Nantes?"
    variant = "WHICH RIVER — of all Europe’s — flows\nthrough ORLÉANS and «Nantes»"
    docs_df = create_documents_df(
        spark, [f"{generate_text(0, 200_000)} {variant} {generate_text(1, 50)}"]
    )
    [match] = find_contamination(docs_df, create_benchmark_df(spark, [item])).collect()
    assert (match.start, match.end, match.similarity) == (200_000, 200_011, 1)


def test_detects_item_present_in_every_document(spark):
    text = " ".join(BENCHMARK_ITEMS[0])
    report_df = contamination_report(
        create_documents_df(spark, [text] * 300),
        create_benchmark_df(spark, [text, text]),
    )
    assert report_df.drop("doc_id").distinct().collect() == [(True, 2, 0, 1)]


def test_template_shared_by_many_items_is_not_contamination(spark):
    template = generate_text(900, 14)
    items = [f"{template} {generate_text(seed, 30)}" for seed in range(40)]
    docs_df = create_documents_df(
        spark, [f"{template} {generate_text(901, 3000)}", items[3]]
    )
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items))
    assert [row.doc_id for row in clean_df.collect()] == [0]


def test_long_passage_shared_by_many_items_is_contamination(spark):
    passage = " ".join(f"shared{i}" for i in range(90))
    items = [f"{passage} {generate_text(seed, 10)}" for seed in range(40)]
    docs_df = create_documents_df(spark, [passage, generate_text(901, 5000)])
    report_df = contamination_report(docs_df, create_benchmark_df(spark, items))
    assert sorted(report_df.collect()) == [
        (0, True, 40, 0, 0.9),
        (1, False, 0, None, 0),
    ]


def test_duplicate_items_retain_all_alignment_seeds(spark):
    item = [f"word{i}" for i in range(80)]
    excerpts = [" ".join(item[start : start + 13]) for start in range(68)]
    items = [" ".join(item) + "?" * n_marks for n_marks in range(40)]
    docs_df = create_documents_df(spark, [*excerpts, generate_text(901, 20_000)])
    report_rows = sorted(
        contamination_report(docs_df, create_benchmark_df(spark, items)).collect()
    )
    assert [row.n_items for row in report_rows] == [40] * 68 + [0]


@pytest.mark.parametrize("items", [[], [None, "", "too few words"]])
def test_keeps_all_documents_when_benchmark_has_no_usable_items(spark, items):
    docs_df = create_documents_df(spark, ["too few words", None])
    assert drop_contaminated(docs_df, create_benchmark_df(spark, items)).count() == 2


def test_drops_only_contaminated_rows_for_duplicate_or_null_ids(spark):
    item = " ".join(BENCHMARK_ITEMS[1])
    docs_df = create_documents_df(
        spark, [(None, item), (None, "clean"), (1, item), (1, item), (1, "clean")]
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK, [(None, item)] * 2)
    )
    assert [row.text for row in clean_df.collect()] == ["clean", "clean"]


def test_sample_contamination_flags_match_substring_search(spark, sample_dir):
    items = [
        " ".join(row.text.split())
        for row in BENCHMARK.read(spark, sample_dir).collect()
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    for row in benchmark_contamination(spark, sample_dir).collect():
        assert row.contaminated == any(item in texts[row.doc_id] for item in items)
