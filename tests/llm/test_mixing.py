"""Test token budgets against hand-computed values and sampling against a full sort of each leaf."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from frostline.llm.mixing import MixtureConfig, allocate_token_budgets, mix_sources
from frostline.llm.queries import mixed_corpus
from frostline.sources.tables import create_literal_df
from tests.llm.corpus import create_documents_df, generate_text, words_of

SUPPLY = {"web/en/a": 1000, "web/en/b": 10, "web/de/a": 1000, "books/en/c": 1000}


def compute_budgets(spark, supply, **config_overrides):
    rows = [(path.split("/"), n_tokens) for path, n_tokens in supply.items()]
    leaves_df = create_literal_df(spark, rows, "path array<string>, supply bigint")
    budget_rows = allocate_token_budgets(
        leaves_df, MixtureConfig(**{"max_epochs": 1, **config_overrides})
    ).collect()
    budget_by_path = {"/".join(row.path): row.budget for row in budget_rows}
    return [budget_by_path.get(path) for path in supply]


def test_shortfall_is_reallocated_to_siblings_first(spark):
    assert compute_budgets(spark, SUPPLY, total_tokens=800) == [190, 10, 200, 400]


def test_shortfall_propagates_up_only_when_siblings_are_exhausted(spark):
    assert compute_budgets(spark, {**SUPPLY, "web/en/a": 40}, total_tokens=800) == [
        40,
        10,
        350,
        400,
    ]
    low_supply = {**SUPPLY, "web/en/a": 40, "web/de/a": 50}
    assert compute_budgets(spark, low_supply, total_tokens=800) == [40, 10, 50, 700]


def test_max_epochs_caps_budget_and_zero_weight_excludes_leaf(spark):
    weights = {"lang": {"de": 0}}
    budgets = compute_budgets(
        spark, SUPPLY, total_tokens=10**12, max_epochs=2.5, weights=weights
    )
    assert budgets == [2500, 25, None, 2500]


def test_rounding_preserves_total_budget(spark):
    supply = {f"web/en/s{i}": 100 for i in range(7)}
    assert Counter(compute_budgets(spark, supply, total_tokens=100)) == {14: 5, 15: 2}


def test_each_leaf_fills_its_budget_in_seeded_shuffle_order(spark):
    input_rows = [(n, generate_text(n, 5 + n % 9), "en", "hot") for n in range(400)]
    input_rows += [(n, generate_text(n, 10), None, None) for n in range(400, 440)]
    input_rows += [
        (None, "no id", "de", "small"),
        *[(500, "a repeated row", "de", "small")] * 2,
    ]
    input_rows += [(600, None, "de", "small"), (601, "", "fr", "empty")]
    config = MixtureConfig(total_tokens=2000, max_epochs=3, seed=5)
    docs_df = create_documents_df(spark, input_rows)
    rows = mix_sources(docs_df, config).collect()
    assert {row.source: row.leaf_budget for row in rows} == {
        "hot": 988,
        None: 988,
        "small": 24,
    }

    epoch = explode(lit([0, 1, 2]).cast("array<bigint>"))
    sort_key = xxhash64(lit(5).cast("bigint"), "epoch", xxhash64("doc_id", "text"))
    expected = Counter()
    tokens_by_source = defaultdict(int)
    for row in docs_df.withColumn("epoch", epoch).orderBy("epoch", sort_key).collect():
        if words_of(row.text) and tokens_by_source[row.source] < (
            24 if row.source == "small" else 988
        ):
            expected[row.doc_id, row.epoch] += 1
            tokens_by_source[row.source] += len(words_of(row.text))
    assert Counter((row.doc_id, row.epoch) for row in rows) == expected
    assert Counter(mix_sources(docs_df.repartition(7), config).collect()) == Counter(
        rows
    )
    reseeded_rows = mix_sources(docs_df, replace(config, seed=6)).collect()
    assert Counter((row.doc_id, row.epoch) for row in reseeded_rows) != expected


def test_sample_mixture_matches_domain_weights(spark, sample_dir):
    tokens_by_domain = dict(
        mixed_corpus(spark, sample_dir).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "news": 0.3, "books": 0.2}, abs=0.02)


@pytest.mark.parametrize("weights", [{"lang": {"en": -1}}, {"language": {"en": 1}}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights=weights)
