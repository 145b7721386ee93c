"""Test the pipeline end to end with one case per stage. The email address is synthetic."""

from itertools import pairwise

import corpus_pipeline
from frostline.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    apply_random_edits,
    generate_words,
    generate_text,
    write_corpus,
)


def generate_junk_text(seed):
    return " ".join(f"{word.upper()}###" for word in generate_words(seed, 150))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    benchmark_item = generate_text(-1, 40)
    original_words = generate_words(-2, 300)
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(10, 50)}
    texts |= {doc_id: generate_junk_text(doc_id) for doc_id in range(50, 90)}
    labels = [(doc_id, int(doc_id < 50), 0) for doc_id in texts]
    texts |= {
        100: generate_junk_text(100),
        101: " ".join(original_words),
        102: " ".join(apply_random_edits(original_words, 2, seed=0)),
        103: f"{generate_text(103, 150)} {benchmark_item}",
        104: f"{generate_text(104, 150)} jo@example.org",
    }
    data_dir = write_corpus(
        tmp_path, list(texts.items()), labels, [(0, benchmark_item)]
    )

    stage_inputs = []

    def record_inputs(stage):
        def run_stage(session, docs_df, sf_dir):
            assert docs_df.dtypes == DOCUMENTS.read(session, sf_dir).dtypes
            stage_inputs.append({row.doc_id: row for row in docs_df.collect()})
            return stage(session, docs_df, sf_dir)

        return run_stage

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_rows = corpus_pipeline.run(spark, data_dir).collect()

    dropped_ids = [
        before.keys() - after.keys() for before, after in pairwise(stage_inputs)
    ]
    assert dropped_ids == [{*range(50, 90), 100}, {102}, {103}, set()]
    clean_docs = stage_inputs[-1]
    assert clean_docs[104].text == f"{generate_text(104, 150)} [EMAIL]"
    assert clean_docs[104].n_chars == len(clean_docs[104].text)
    assert all(row[:5] == tuple(clean_docs[row.doc_id]) for row in mixed_rows)
    assert 0.7 < len(mixed_rows) / len(clean_docs) < 0.9
