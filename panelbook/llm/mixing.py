"""Mix data sources to target weights using only built-in Spark functions.

A token budget is allocated top-down over the domain, language and source hierarchy. Each leaf then
samples its documents in seeded epochs until its budget is exhausted.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelbook.llm.ledger import ID_HASH, IDENTITY, DocumentIndex
from panelbook.llm.seeded_order import seeded_uniform, with_prefix_sum
from panelbook.operators.joins import lookup
from panelbook.scratch import stage

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """The target composition and size of a data mixture.

    ``domains`` lists the sources in each domain. Unlisted and null sources go to ``OTHER_DOMAIN``.
    ``weights`` maps a level (``domain``, ``lang`` or ``source``) to each name's weight relative to
    its siblings. Unlisted and null names default to 1, and a weight of 0 excludes the branch.
    The total budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus's token
    count. No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        sources = list(chain.from_iterable(self.domains.values()))
        if len(set(sources)) < len(sources):
            raise ValueError("A source belongs to one domain only.")
        if not self.weights.keys() <= set(LEVELS):
            raise ValueError(f"Weights are given by level: {', '.join(LEVELS)}.")
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        numeric_values = [
            *weights,
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(0 <= value < math.inf for value in numeric_values):
            raise ValueError(
                "Weights, budget and epochs must be finite and not negative."
            )

    def domain_of(self, source: Column) -> Column:
        """Return a column that maps ``source`` to its domain."""
        source_domains = {
            name: domain for domain, names in self.domains.items() for name in names
        }
        return _lookup_or_default(source, source_domains, OTHER_DOMAIN)

    def weight_at(self, level: str) -> Column:
        """Return a column with each node's weight relative to its siblings at ``level``."""
        weights = {
            name: float(weight) for name, weight in self.weights.get(level, {}).items()
        }
        return _lookup_or_default(F.col(level), weights, 1.0)


def _lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    map_column = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(map_column, key), F.lit(default))


def count_words(text_column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, as a proxy for the token count."""
    return F.regexp_count(F.col(text_column), F.lit(r"\S+"))


def _allocate_budget(
    nodes: DataFrame, parent_keys: Sequence[str], level: str
) -> DataFrame:
    """Split each ``parent_budget`` by ``weight``, capping every node at its ``capacity``.

    This is weighted water-filling: siblings saturate in order of capacity per unit weight. Assuming
    that all siblings before a node are saturated gives a candidate rate of tokens per unit weight
    for the rest, and the highest candidate is the actual rate. Shares are rounded on their running
    total so that the integer budgets preserve the sum.
    """
    capacity = F.col("capacity")
    weight = F.col("weight")
    share = F.col("share")
    siblings = Window.partitionBy(*parent_keys)
    sort_key = F.struct(capacity / weight, level)
    prefix_window, suffix_window = (
        siblings.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for order in (sort_key.asc(), sort_key.desc())
    )
    remaining_budget = F.col("parent_budget") - (
        F.sum(capacity).over(prefix_window) - capacity
    )
    prev_total = F.lag("reached", 1, 0).over(siblings.orderBy(sort_key))
    return (
        nodes.withColumn("rate", remaining_budget / F.sum(weight).over(suffix_window))
        .withColumn("share", F.least(capacity, F.max("rate").over(siblings) * weight))
        .withColumn("reached", F.round(F.sum(share).over(prefix_window)).cast("long"))
        .select(
            *parent_keys,
            level,
            F.least(capacity, F.col("reached") - prev_total).alias("budget"),
        )
    )


def plan_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``LEVELS`` columns and token ``supply``.

    A branch's capacity is the total supply of its leaves times ``max_epochs``. A source's shortfall
    is therefore redistributed first to other sources in its language, then to other languages in
    its domain, and finally to other domains. If the whole tree is exhausted, the mixture is smaller
    than requested. Window functions here run over sibling nodes, never over documents.
    """
    has_weight = F.least(*map(config.weight_at, LEVELS)) > 0
    eligible_leaves = leaves.filter(has_weight & (F.col("supply") > 0))
    total_budget = F.lit(config.total_tokens)
    if config.total_tokens is None:
        total_budget = F.round(
            leaves.agg(F.sum("supply")).scalar() * config.corpus_share
        )
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = (
            eligible_leaves.groupBy(*parent_keys, level)
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumn("weight", config.weight_at(level))
        )
        if parent_keys:
            nodes = lookup(nodes, budgets, parent_keys, nulls_match=True)
        with_parent_budget = nodes.withColumn(
            "parent_budget", F.col("budget") if parent_keys else total_budget
        )
        budgets = _allocate_budget(with_parent_budget, parent_keys, level)
    return lookup(leaves, budgets, LEVELS, "left", nulls_match=True).fillna(
        0, ["budget"]
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per use of a document with its zero-based ``epoch``.

    Also adds ``domain``, ``n_tokens`` and ``leaf_budget``. ``token_count`` gives a document's size
    and defaults to its word count. Each epoch of a leaf has its own seeded order. The leaf takes
    the prefix of its epochs whose token total is closest to its budget, preferring the longer one
    on ties. Documents are never truncated, so the total is off by at most half a document.

    Documents with no tokens, such as null or empty texts, are never sampled. A null language or
    source forms its own branch. Duplicate rows and rows without ids each count as a document.
    Existing columns with the added names are overwritten. Empty input produces empty output.
    """
    n_tokens = F.col("n_tokens")
    source = F.col("source").cast("string")
    doc_index = DocumentIndex(
        docs,
        config.domain_of(source).alias("domain"),
        F.col("lang").cast("string").alias("lang"),
        source.alias("source"),
        (count_words() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens"),
    )
    candidates = doc_index.occurrences().filter(n_tokens > 0)
    leaves = candidates.groupBy(*LEVELS).agg(
        F.sum(n_tokens).alias("supply"), F.count("*").alias("group_rows")
    )
    plan = plan_budgets(stage(leaves, "leaves"), config).select(
        *LEVELS,
        "group_rows",
        F.col("budget").alias("leaf_budget"),
        F.expr("budget div supply").cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("supply")).alias("rest"),
    )
    # Full epochs include every document, so only the final partial epoch needs ordering.
    with_sort_key = lookup(
        candidates, stage(plan, "budgets"), LEVELS, nulls_match=True
    ).withColumn("place", seeded_uniform(config.seed, "whole_epochs", ID_HASH, "copy"))
    with_offsets = with_prefix_sum(
        with_sort_key, "tokens_before", n_tokens, LEVELS, [*IDENTITY, "copy"]
    )
    in_partial_epoch = 2 * F.col("tokens_before") + n_tokens <= 2 * F.col("rest")
    n_epochs = F.col("whole_epochs") + in_partial_epoch.cast("int")
    sampled = with_offsets.filter(n_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1))
    )
    return doc_index.apply(sampled, "domain", "epoch", "n_tokens", "leaf_budget")
