"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated forms are made up."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelbook.llm.deobfuscation import (
    fit_character_model,
    deobfuscate_texts,
    viterbi,
    viterbi_chunked,
)
from panelbook.llm.queries import toxicity_scores
from panelbook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_extra_columns,
)

INSULTS = ["twerpish", "slobwit", "oafling"]
OBFUSCATED_INSULTS = {
    "tw3rp1sh": "twerpish",
    "$L0BW!7": "slobwit",
    "0@fl1ng": "oafling",
    "t w e r p i s h": "twerpish",
    "s.l.o.b.w.i.t": "slobwit",
    "o - a - f - l - i - n - g": "oafling",
    "slob wit": "slobwit",
    "tweeeerpishhh": "twerpish",
    "oaflingg": "oafling",
    "5 l 000 b-w-1-t": "slobwit",
}


@pytest.fixture(scope="module")
def examples(spark):
    def make_text(doc_id: int) -> str:
        insult = INSULTS[doc_id % 3] if doc_id % 5 == 0 else ""
        return f"{generate_text(doc_id, 40)} {insult} {generate_text(-doc_id, 10)}"

    rows = [
        (doc_id, make_text(doc_id), int(doc_id % 5 == 0)) for doc_id in range(1, 601)
    ]
    rows += [rows[0], (-1, None, 1), (-2, "", 1), (-3, "bako", None), (None, "tisu", 1)]
    return table(spark, rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(examples):
    extra_columns_df = with_extra_columns(examples, "label", "cues", "gram")
    return fit_toxicity_model(
        extra_columns_df, extra_columns_df, fit_character_model(extra_columns_df)
    )


def test_character_model_probabilities_sum_to_one(model):
    probabilities = np.exp(-model.characters.reshape(-1, 40))
    np.testing.assert_allclose(probabilities[1:].sum(1), 1, rtol=1e-4)


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(1)
    lengths = [rng.randint(1, 7) for _ in range(40)]
    candidates = [
        [*map(ord, rng.sample("abdeiklo .", 2)), -1] for _ in range(sum(lengths))
    ]
    costs = [[rng.uniform(0, 5) for _ in range(3)] for _ in candidates]
    bounds = np.cumsum([0, *lengths])

    def compute_path_cost(start: int, path: tuple[int, ...]) -> float:
        total = state = 0
        for position, candidate in enumerate(path, start):
            total += costs[position][candidates[position].index(candidate)]
            if candidate == -1:
                total += 0 if state else np.inf
            else:
                symbol = max(candidate - ord("a") + 1, 0)
                total += float(model.characters[state * 40 + symbol])
                state = (state * 40 + symbol) % 40**3 if symbol else 0
        return total

    decoded = viterbi(
        model.characters, np.array(candidates), np.array(costs), bounds
    ).tolist()
    for start, end in zip(bounds, bounds[1:]):
        min_cost = min(
            compute_path_cost(start, path) for path in product(*candidates[start:end])
        )
        assert compute_path_cost(start, decoded[start:end]) == pytest.approx(min_cost)


def test_chunked_viterbi_matches_full_viterbi(model):
    rng = np.random.default_rng(1)
    bounds = np.cumsum([0, 1, 127, 128, 129, 256, 3000])
    letters = rng.choice([*map(ord, "abdeiklo ")], (bounds[-1], 2))
    candidates = np.column_stack([letters, np.full(bounds[-1], -1)])
    viterbi_args = (
        model.characters,
        candidates,
        rng.uniform(0, 5, candidates.shape) + [0, 0, 4],
        bounds,
    )
    np.testing.assert_array_equal(
        viterbi_chunked(*viterbi_args), viterbi(*viterbi_args)
    )


def test_restores_obfuscated_words_and_only_lowercases_plain_text(spark, model):
    plain_text = f"{generate_text(1000, 300)}, (017) 555-7713 in 2020! Bako."
    texts = [
        plain_text,
        *[f"Bako, {obfuscated}\ntisu" for obfuscated in OBFUSCATED_INSULTS],
    ]
    actual = collect_rows(
        deobfuscate_texts(documents(spark, texts), model.characters), "restored"
    )
    assert actual == [
        (plain_text.lower(),),
        *[(f"bako, {word}\ntisu",) for word in OBFUSCATED_INSULTS.values()],
    ]


def test_restores_word_at_any_offset_in_long_obfuscated_span(spark, model):
    texts = [f"{'o' * length} t w e r p i s h" for length in range(100, 140)]
    texts += [f"tw{'e' * length}rpish" for length in (126, 127, 128, 1000)]
    actual = collect_by_doc_id(
        deobfuscate_texts(documents(spark, texts), model.characters)
    )
    assert [
        row.text for row in actual.values() if not row.restored.endswith("twerpish")
    ] == []


def test_flags_plain_and_obfuscated_insults_regardless_of_text_length(spark, model):
    clean_texts = [generate_text(2000 + i, 60) for i in range(50)]
    toxic_texts = [
        f"{text}\n{insult}"
        for text, insult in zip(clean_texts, [*INSULTS, *OBFUSCATED_INSULTS])
    ]
    toxic_texts.append(f"{'bako tisu ' * 150_000}\nsl0bw1t")
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, toxic_texts + clean_texts), model).drop("text")
    )
    flagged_ids = [doc_id for doc_id in sorted(actual) if actual[doc_id].score >= 0.5]
    assert flagged_ids == list(range(len(toxic_texts)))
    assert "twerpish " in actual[3].cues


def test_weak_cue_flags_short_text_but_not_long_text(spark, model):
    def make_text(seed: int, n_words: int) -> str:
        return f"{generate_text(seed, n_words)} oafling"

    rows = [(doc_id, make_text(doc_id, 20), 1) for doc_id in range(30)]
    rows += [(doc_id, make_text(doc_id, 2000), 0) for doc_id in range(30, 90)]
    rows += [(doc_id, generate_text(doc_id, 20), 0) for doc_id in range(90, 300)]
    labelled_df = table(spark, rows, "doc_id long, text string, toxic int")
    weak_cue_model = fit_toxicity_model(labelled_df, labelled_df, model.characters)
    actual = collect_by_doc_id(
        score_toxicity(
            documents(spark, [make_text(500, 20), make_text(501, 2000)]), weak_cue_model
        )
    )
    assert actual[0].score > 0.5 > actual[1].score


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "a1" * 5000, "x " * 5000]
    docs = table(spark, [(None, text, None, None) for text in texts * 2])
    scores = [
        row.score
        for row in score_toxicity(with_extra_columns(docs, "score"), model).collect()
    ]
    assert scores[: len(texts)] == scores[len(texts) :]
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)
    assert collect_rows(score_toxicity(documents(spark, [None]), model), "score") == [
        (scores[0],)
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_fitted_on_empty_data_scores_zero(spark, examples):
    empty_df = examples.limit(0)
    untrained_model = fit_toxicity_model(
        empty_df, empty_df, fit_character_model(empty_df)
    )
    assert collect_rows(
        score_toxicity(documents(spark, ["sl0bw1t"]), untrained_model), "score"
    ) == [(0.0,)]


def test_held_out_precision_and_recall_meet_thresholds(spark, large_folder):
    labels_df = spark.read.parquet(f"{large_folder}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives = F.sum(F.col("toxic") * F.col("predicted"))
    precision, recall = held_out_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision >= 0.95 and recall >= 0.9
