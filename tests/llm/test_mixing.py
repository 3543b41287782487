"""Tests for token budgets against hand-computed values, and for sampling documents to fill them."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelbook.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from panelbook.llm.seeded_order import seeded_uniform
from tests.compare import collect_rows
from tests.llm.corpus import documents, table, with_extra_columns

LEAF_GROUPS = [
    ("web", "en", "big", 1000),
    ("web", "en", "small", 10),
    ("web", "de", "big", 100),
    ("books", "en", "shelf", 500),
]
SIZED_DOCUMENTS_SCHEMA = "doc_id long, lang string, source string, size long"


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        # Every group has enough tokens, so each level splits its budget evenly.
        (MixtureConfig(total_tokens=80, max_epochs=1), [10, 10, 20, 40]),
        # The small source's shortfall is reallocated only to its sibling.
        (MixtureConfig(total_tokens=400, max_epochs=1), [90, 10, 100, 200]),
        # German is exhausted, so English covers the shortfall within the same domain.
        (MixtureConfig(total_tokens=800, max_epochs=1), [290, 10, 100, 400]),
        # Budget moves to the other domain only when a whole domain is exhausted.
        (MixtureConfig(total_tokens=1400, max_epochs=1), [790, 10, 100, 500]),
        (MixtureConfig(total_tokens=10**6, max_epochs=2), [2000, 20, 200, 1000]),
        (
            MixtureConfig(
                weights={"domain": {"web": 3}, "lang": {"de": 0}}, total_tokens=400
            ),
            [270, 30, 0, 100],
        ),
        (
            MixtureConfig(weights={"source": {"shelf": 0}}, corpus_share=0.2),
            [131, 30, 161, 0],
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, recipe, expected):
    leaves_df = table(
        spark, LEAF_GROUPS, "domain string, lang string, source string, supply long"
    )
    budgets = {row[:4]: row.budget for row in plan_budgets(leaves_df, recipe).collect()}
    assert [budgets[leaf] for leaf in LEAF_GROUPS] == expected


def test_each_leaf_selects_shuffled_epoch_prefix_closest_to_budget(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["a", "b", "c", None]
    rows = [
        (
            doc_id,
            rng.choice(["en", "de", None]),
            rng.choice(sources),
            rng.randrange(1, 50),
        )
        for doc_id in range(1500)
    ]
    docs_df = table(spark, rows, SIZED_DOCUMENTS_SCHEMA)
    config = MixtureConfig(
        {"x": ["hot", "a"], "y": ["b"]}, {"lang": {"en": 2.5}}, 20_011, seed=7
    )
    mixture_rows = mix_sources(docs_df.repartition(5), config, F.col("size")).collect()
    budgets = {(row.lang, row.source): row.leaf_budget for row in mixture_rows}
    assert sum(budgets.values()) == 20_011

    id_hash = F.xxhash64(F.col("doc_id").cast("string"))
    copy_index = F.lit(0).cast("long")
    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    cumulative_tokens, expected = defaultdict(int), []
    for row in epochs_df.orderBy(
        "epoch", seeded_uniform(7, "epoch", id_hash, copy_index)
    ).collect():
        if (
            cumulative_tokens[row.lang, row.source] + row.size / 2
            <= budgets[row.lang, row.source]
        ):
            expected.append((row.doc_id, row.epoch))
        cumulative_tokens[row.lang, row.source] += row.size
    assert sorted((row.doc_id, row.epoch) for row in mixture_rows) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}

    reseeded_df = mix_sources(docs_df, replace(config, seed=8), F.col("size"))
    assert sorted(collect_rows(reseeded_df, "doc_id", "epoch")) != sorted(expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, "a b", "en", "web")] * 600 + [(None, "c d\te", None, None)]
    rows += [
        (2, None, "en", "web"),
        (3, " ", "en", "web"),
        (4, "word " * 300_000, "de", "web"),
    ]
    docs_df = with_extra_columns(
        table(spark, rows), "epoch", "place", "copy", "budget", "domain"
    )
    mixture_df = mix_sources(docs_df, MixtureConfig(corpus_share=9, max_epochs=2))
    row_counts = Counter(
        collect_rows(mixture_df, "doc_id", "n_tokens", "domain", "budget")
    )
    assert row_counts == {
        (1, 2, "other", "clutter"): 1200,
        (None, 2, "other", "clutter"): 2,
        (4, 300_000, "other", "clutter"): 2,
    }
    assert mix_sources(documents(spark, []), MixtureConfig()).collect() == []


@pytest.mark.parametrize(
    "settings",
    [
        {"domains": {"x": ["a"], "y": ["a"]}},
        {"weights": {"language": {}}},
        {"weights": {"lang": {"en": -1}}},
        {"corpus_share": float("nan")},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
