"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from frostline.llm.pii import boosting
from frostline.llm.pii.candidates import (
    LOOSE_PATTERNS,
    extract_features,
    find_candidates,
)
from frostline.llm.pii.detector import fit_detector, detect_pii_spans, redact_documents
from frostline.llm.pii.examples import (
    generate_synthetic_examples,
    generate_synthetic_sentences,
)
from frostline.llm.queries import pii_report
from frostline.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_document_texts

# Conventional regexes for the standard PII formats, using backtracking quantifiers.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, detector, texts):
    spans_df = create_documents_df(spark, texts).select(
        "doc_id", detect_pii_spans(col("text"), detector)
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def redact(spark, detector, texts):
    rows = redact_documents(create_documents_df(spark, texts), detector).collect()
    return [row.text for row in sorted(rows)]


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = random.Random(3)
    fragments = [
        *"+-. ()@_a🚚\n07",
        "255.",
        "256.",
        "1.2.",
        "x@y.z",
        "4111111111111111",
        "+49 30 55",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(3000)),
    ]
    expected = [reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    detected = detect_spans(spark, detector, texts)
    assert [
        [(s.kind, s.start, s.end) for s in spans if s.strict] for spans in detected
    ] == expected


def test_model_redacts_loose_matches_without_false_positives(spark, detector):
    redactions = {
        "🚚 jo [at] example [dot] org, or (415) 555-0134.": "🚚 [EMAIL], or [PHONE].",
        "see +1 (605) 555-0105 4111111111111111 now": "see [PHONE] [CARD] now",
        "SSN 078051120 from 2001:db8::8a2e:7334": "SSN [NATIONAL_ID] from [IP]",
        "then password=9855ae4fa49702326c and": "then password=[SECRET] and",
        "call me on 4155550134 today": "call me on [PHONE] today",
        "+1234567890@example.org": "[EMAIL]",
    }
    non_pii = [
        None,
        "order 4155550134 ships on 2024-05-06 at 12:30:45",
        "commit 6b526d9e98196c4dff5a73e8083186bb0ce9e5bd of 1999-2004",
        "Licensed under CC BY-NC 4.0. We look at things.",
    ]
    assert redact(spark, detector, [*redactions, *non_pii]) == [
        *redactions.values(),
        *non_pii,
    ]


def test_long_secret_is_fully_redacted(spark, detector):
    # Synthetic token, not a real credential.
    token = "aB3xK9mQ7z" * 40
    texts = [f"then token={token} and", f"use ghp_{token} now"]
    assert redact(spark, detector, texts) == [
        "then token=[SECRET] and",
        "use [SECRET] now",
    ]


def test_long_tokens_yield_untruncated_candidates_with_features(spark):
    tokens = ["x" * 300 + "7", "2020" * 50_000 + "xy"]
    secrets = F.filter(
        find_candidates(col("text"), LOOSE_PATTERNS),
        lambda candidate: candidate["kind"] == "secret",
    )
    candidates_df = create_documents_df(spark, tokens).select(
        "text", secrets["value"], transform(secrets, extract_features)
    )
    assert all(
        values == [text] and features
        for text, values, features in candidates_df.collect()
    )


def test_precision_and_recall_on_held_out_sentences(spark, detector):
    sentences = list(generate_synthetic_sentences(2000, seed=99))
    detected = detect_spans(
        spark, detector, [sentence["text"] for sentence in sentences]
    )
    predicted = {
        (i, span.start, span.end) for i, spans in enumerate(detected) for span in spans
    }
    expected = {
        (i, s["start"], s["end"])
        for i, row in enumerate(sentences)
        for s in row["spans"]
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    runs = [fragment * 100_000 for fragment in ("7", "1 ", "a", "a-", "+1", ": ")]
    many_emails = "é a@b.org " * 20_000
    texts = [*(f"{run} x@y.org" for run in runs), "x@y" + ".z" * 100_000, many_emails]
    expected = [*(f"{run} [EMAIL]" for run in runs), "[EMAIL]", "é [EMAIL] " * 20_000]
    assert redact(spark, detector, texts) == expected


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 9, (600, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 3] > 5)
    trees = boosting.fit_trees(features[:400], labels[:400], count=20, depth=3)
    margins = sum(tree.predict(features[400:]) for tree in trees)
    assert ((margins > 0) == labels[400:]).all()
    features_df = create_literal_df(
        spark, zip(features[400:].tolist()), "features array<int>"
    )
    spark_margins = features_df.select(
        boosting.predict_margin(trees, col("features"))
    ).collect()
    assert [margin for (margin,) in spark_margins] == pytest.approx(margins)


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(0, 2, 50_000)
    labels = rng.random(len(log_odds)) < boosting.logistic(log_odds)
    assert boosting.platt_scaling(4 * log_odds + 2, labels) == pytest.approx(
        (0.25, -0.5), abs=0.03
    )


def test_fit_rejects_too_few_annotations(spark):
    with pytest.raises(ValueError, match="Too few"):
        fit_detector(generate_synthetic_examples(spark, count=0))


def test_sample_report_includes_reference_spans_and_ignores_non_pii(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    for row in pii_report(spark, sample_dir).collect():
        spans = reference_spans(texts[row.doc_id])
        span_keys = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(span_keys).encode()).hexdigest()
        assert [key for key in row.spans.split(",") if key in span_keys] == span_keys
        # The sample also has card-like numbers that fail the Luhn check and must not be redacted.
        valid_cards = [
            n for n in re.findall("[0-9]{16}", texts[row.doc_id]) if is_valid("card", n)
        ]
        pii_marker = re.search(r"AKIA|=|\+1", texts[row.doc_id])
        assert bool(row.spans) == bool(spans or valid_cards or pii_marker)
