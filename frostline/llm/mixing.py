"""Resample a corpus to target weights, using token budgets over a domain/language/source tree.

Each node's budget is split among its children by weight. A child is capped at its subtree's
capacity, and the excess is redistributed to its siblings. A shortfall therefore propagates to the
parent level only when all siblings are at capacity.

Each leaf then samples its documents epoch by epoch, with a separate seeded shuffle per epoch, until
its budget is met. Only the cutoff in the final epoch has to be computed; no text is sorted.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from frostline.llm.expressions import WORD, nested_literal, text_or_empty
from frostline.llm.rows import unwrap_rows, wrap_row
from frostline.sources.scratch import Materializer, materialize, scratch_tables

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for the target data mixture.

    `domains` maps sources to domains; unlisted sources default to `OTHER_DOMAIN`. `weights` maps
    each of the `LEVELS` to weights by name, relative to sibling nodes. Unlisted names use
    `default_weight`, and a weight of 0 excludes the subtree. The budget is `total_tokens` if set,
    otherwise `corpus_share` of all tokens. No leaf is sampled for more than `max_epochs` epochs.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        settings = [
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if min(weights + settings) < 0 or not set(self.weights) <= set(LEVELS):
            raise ValueError(f"Nothing may be negative, and the levels are {LEVELS}.")

    def weight(self, depth: int) -> Column:
        """Look up the weight of the name at zero-based index `depth` in the `path` column."""
        weights = nested_literal(
            dict(self.weights.get(LEVELS[depth], {})), "map<string, double>"
        )
        return coalesce(weights[col("path")[depth]], lit(float(self.default_weight)))


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Resample `docs` (doc_id, text, lang, source), emitting each row once per sampled epoch.

    `tokens` is the document's token count and defaults to its word count. Adds `domain`,
    `n_tokens`, `epoch` (zero-based), `shuffle_key` (sort key within the epoch) and `leaf_budget`,
    overwriting existing columns with those names. The result is independent of input partitioning.

    Documents are never truncated, so a leaf ends with the document that meets or exceeds its
    budget. Duplicate rows all count; they share a shuffle key and are sampled together. Documents
    with no tokens, such as null or empty texts, are dropped. A null language or source forms its
    own group with the default weight. Null IDs pass through, and empty input gives empty output.
    """
    tokens = regexp_count(text_or_empty(), lit(WORD)) if tokens is None else tokens
    domain_map = nested_literal(dict(config.domains), "map<string, string>")
    domain = coalesce(domain_map[col("source")], lit(OTHER_DOMAIN))
    keyed_docs = docs.select(
        wrap_row(),
        array(domain, "lang", "source").alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        tokens.cast("bigint").alias("tokens"),
    )
    with scratch_tables(docs.sparkSession, "mixing") as materializer:
        doc_sizes = materializer(keyed_docs.drop("row")).filter(col("tokens") > 0)
        leaf_stats = doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("documents")
        )
        budgets = materializer(allocate_token_budgets(materializer(leaf_stats), config))
        plan = materialize(
            _build_sampling_plan(doc_sizes, budgets, config.seed, materializer),
            "mixing-plan",
        )

    in_last_epoch = _shuffle_key(config.seed, col("whole_epochs")) <= col("last_key")
    num_epochs = col("whole_epochs") + when(in_last_epoch, 1).otherwise(0)
    epochs = when(
        (col("tokens") > 0) & (num_epochs > 0), sequence(lit(0), num_epochs - 1)
    )
    new_columns = {
        "domain": col("path")[0],
        "n_tokens": col("tokens"),
        "epoch": col("epoch"),
        "shuffle_key": _shuffle_key(config.seed, col("epoch")),
        "leaf_budget": col("budget"),
    }
    return unwrap_rows(
        keyed_docs.join(plan, "path").withColumn("epoch", explode(epochs)), new_columns
    )


def allocate_token_budgets(leaf_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a `budget` column to `leaf_stats`, which has a three-level `path` and a token `supply`.

    Budgets are integer token counts that sum to the configured total, or to the total capacity if
    that is smaller. Leaves with a zero weight anywhere on their path are dropped.
    """
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaf_stats.agg(F.sum("supply")).first()[0] or 0)
        )
    active_leaves = leaf_stats.filter(
        least(*map(config.weight, range(len(LEVELS)))) > 0
    )
    capacity = F.sum(floor(col("supply") * config.max_epochs)).alias("capacity")

    def aggregate_level(depth: int) -> DataFrame:
        subtrees = active_leaves.groupBy(
            F.slice("path", 1, depth + 1).alias("path")
        ).agg(capacity)
        node_columns = {
            "parent": F.slice("path", 1, depth),
            "weight": config.weight(depth),
        }
        return subtrees.withColumns(node_columns)

    budgets = _allocate_sibling_budgets(
        aggregate_level(0).withColumn("available", lit(total_budget))
    )
    for depth in range(1, len(LEVELS)):
        parent_budgets = budgets.toDF("parent", "available")
        budgets = _allocate_sibling_budgets(
            aggregate_level(depth).join(parent_budgets, "parent")
        )
    return active_leaves.join(budgets, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit weight, capped at capacity.

    Siblings saturate in order of capacity per weight. Assuming that all siblings before a given
    one are saturated yields a lower bound on the rate; the largest such bound is the actual rate.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(col_name: str) -> Column:
        return coalesce(F.sum(col_name).over(preceding_window), lit(0))

    remaining_weight = greatest(
        F.sum("weight").over(sibling_window) - sum_preceding("weight"), "weight"
    )
    share = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    # Carry fractional tokens across siblings so that rounding preserves the total.
    carry = F.round(sum_preceding("fraction") + col("fraction")) - F.round(
        sum_preceding("fraction")
    )
    return (
        nodes.withColumn(
            "rate", (col("available") - sum_preceding("capacity")) / remaining_weight
        )
        .withColumn("share", share)
        .withColumn("fraction", col("share") - floor("share"))
        .select("path", (floor("share") + carry).cast("bigint").alias("budget"))
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed).cast("bigint"), epoch.cast("bigint"), "identity")


def _build_sampling_plan(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int, materializer: Materializer
) -> DataFrame:
    """Return each leaf's `budget`, `whole_epochs` and, for a partial epoch, its cutoff `last_key`.

    A leaf with n documents is bucketed into about sqrt(n) key ranges. The cutoff range is found
    first, then the cutoff key within it, so no window partition exceeds roughly sqrt(n) rows.
    """
    plan = budgets.select(
        "path",
        "budget",
        expr("budget div supply").alias("whole_epochs"),
        (col("budget") % col("supply")).alias("needed"),
        (64 - ceil(log2(col("documents") + 1) / 2)).cast("int").alias("range_bits"),
    )
    bucketed_docs = (
        doc_sizes.join(plan.filter(col("needed") > 0), "path")
        .withColumn("last_key", _shuffle_key(seed, col("whole_epochs")))
        .withColumn("range", expr("shiftright(last_key, range_bits)"))
    )
    cutoff_bucket = bucketed_docs.drop("needed").join(
        materializer(_find_budget_cutoff(bucketed_docs, "range")), ["path", "range"]
    )
    cutoff_keys = _find_budget_cutoff(cutoff_bucket, "last_key").drop("needed")
    return plan.select("path", "budget", "whole_epochs").join(
        cutoff_keys, "path", "left"
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `needed`.

    The returned `needed` is the number of tokens still required from the rows with that value.
    """
    token_totals = df.groupBy("path", "needed", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    remaining_budgets = token_totals.withColumn(
        "needed", col("needed") - preceding_tokens
    )
    cutoffs = remaining_budgets.filter(col("needed").between(1, col("tokens")))
    return cutoffs.select("path", order_col, "needed")
