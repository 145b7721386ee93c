"""Test license retrieval against brute-force containment over every window and template."""

import math
import random
import re

import pytest

from frostline.llm import licenses
from frostline.llm.license_templates import COMMON_LICENSES, Template
from frostline.llm.queries import document_licenses
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_document_texts,
    generate_text,
)


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def containment(text, template):
    text_shingles = shingles(text)
    template_shingles = shingles(template.text)
    stride = 2 ** math.ceil(math.log2(len(template_shingles) * licenses.MAX_SPAN_RATIO))
    windows = (
        set(text_shingles[start : start + 2 * stride])
        for start in range(0, len(text_shingles), stride)
    )
    return max(len(window & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


@pytest.mark.parametrize("broadcast_rows", [0, licenses.MAX_BROADCAST_ROWS])
def test_retrieval_matches_brute_force_containment(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, texts = random.Random(1), []
    for seed, template in enumerate(COMMON_LICENSES * 3):
        notice = apply_random_edits(
            template.text.upper().split(), rng.randrange(3), seed
        )
        adjacent_notice = rng.choice(COMMON_LICENSES).text.split()[1:]
        texts.append(
            " ".join(
                [
                    *generate_words(seed, rng.randrange(3, 200)),
                    *notice,
                    *adjacent_notice,
                ]
            )
        )
    rows = licenses.find_notices(create_documents_df(spark, texts)).collect()
    expected = [
        (doc_id, template.license, score)
        for doc_id, text in enumerate(texts)
        for template in COMMON_LICENSES
        if (score := containment(text, template)) >= 0.8
    ]
    retrieved = [(row.key.doc_id, row.license, row.containment) for row in rows]
    assert sorted(retrieved) == sorted(expected)
    assert any(score < 1 for *_, score in expected)


def test_lsh_bands_meet_false_negative_bound():
    config = licenses.LicenseScanConfig()
    worst_jaccard = 8 / (32 + 10 - 8)
    assert (1 - worst_jaccard**config.band_rows) ** config.bands(
        10, 32
    ) <= config.miss_chance


def test_selects_best_matching_notice_and_strictest_terms(spark):
    header = max((t.text for t in COMMON_LICENSES if t.license == "GPL-2.0"), key=len)
    texts = [
        header,
        "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
        f"{generate_text(0, 200_000)} TOUS DROITS RÉSERVÉS",
        "All our rights are reserved for the MIT team",
    ]
    rows = (
        licenses.scan_licenses(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.terms) for row in rows] == [
        (["GPL-2.0"], "copyleft"),
        (["CC-BY-NC-4.0", "MIT"], "non_commercial"),
        (["All-Rights-Reserved"], "reserved"),
        ([], None),
    ]
    assert (rows[2].notices[0].start, rows[2].notices[0].end) == (200_000, 200_003)


@pytest.mark.parametrize(
    ("templates", "expected"),
    [
        ([], []),
        (
            [
                Template("Short", "x", "two words"),
                Template("Own", "x", "for staff only"),
            ],
            ["Own"],
        ),
    ],
)
def test_supports_custom_templates(spark, templates, expected):
    docs_df = create_documents_df(spark, ["two words, for staff only"])
    assert licenses.scan_licenses(docs_df, templates).first().licenses == expected


def test_sample_license_detection_matches_regex_search(spark, sample_dir):
    reported_ids = {
        row.doc_id
        for row in document_licenses(spark, sample_dir).collect()
        if row.licenses
    }
    texts = read_document_texts(sample_dir)
    assert reported_ids == {
        i for i in texts if re.search("(?i)licensed? |license\\.|reserved", texts[i])
    }
