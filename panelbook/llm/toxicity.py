"""Score deobfuscated text for toxicity.

A few words can make a long text toxic, so the score is a noisy-OR. Each occurrence of a *cue* (a
word or word prefix) in the deobfuscated text adds that cue's *hazard*, and the text is non-toxic
with probability exp(-total hazard). Other words do not dilute the score. Weak cues also occur in
long non-toxic texts and are only informative at high density, so each cue has a second hazard for
its occurrences per hundred words. Cues and hazards are learned from labelled texts; there is no
built-in word list.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelbook.llm.blocks import (
    WHITESPACE,
    Block,
    records,
    find_runs,
    spread,
    with_text_metrics,
)
from panelbook.llm.deobfuscation import deobfuscate_block
from panelbook.llm.seeded_order import with_sampling_key, sample_examples
from panelbook.operators.joins import lookup
from panelbook.scratch import stage

TRAINING_BYTES = 32 << 20

_STEM_LENGTHS = range(3, 9)
# The two measures of a text's exposure to a cue. Each has its own hazard.
_EXPOSURE_COLUMNS = ("uses", "density")
# Exposures are capped at this value, as higher ones add no information.
_SATURATION = 3
# Added to each word count, so that one occurrence in a very short text does not give a high density.
_PADDING_WORDS = 50
# Minimum log-likelihood ratio, against independence from the label, for a cue to be a candidate.
_MIN_EVIDENCE = 4.0
# Pseudo-count of non-toxic texts added per cue to suppress spurious correlations.
_SHRINKAGE = 2.0
_EM_ITERATIONS = 15
_MIN_REPORTED_HAZARD = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the cues and their hazards, and the base hazard shared by all texts.

    Whole-word cues end in a space to distinguish them from prefixes. ``hazards`` has one row for
    occurrence counts and one for density.
    """

    characters: np.ndarray
    cues: pa.Array
    hazards: np.ndarray
    base_hazard: float


def _find_cues(
    char_model: np.ndarray, vocabulary: pa.Array | None, block: Block
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the text index, cue and exposures per text-cue pair, limited to ``vocabulary`` if set."""
    letters = Block(deobfuscate_block(char_model, block).texts(letters_only=True))
    starts, ends = find_runs(~WHITESPACE[letters.data])
    encoded = letters.pieces(starts, ends).dictionary_encode()
    words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    lengths = pc.utf8_length(encoded.dictionary)
    stems = [
        pc.if_else(
            pc.less(lengths, length), None, pc.utf8_slice_codeunits(words, 0, length)
        )
        for length in _STEM_LENGTHS
    ]
    forms = pa.concat_arrays([words, *stems])
    vocabulary = forms.drop_null().unique() if vocabulary is None else vocabulary
    cue_ids = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()

    cues_by_word = cue_ids.reshape(1 + len(stems), len(words)).T
    bounds = np.searchsorted(
        np.nonzero(cues_by_word >= 0)[0], np.arange(len(words) + 1)
    )
    word_ids = encoded.indices.to_numpy()
    occurrences, cue_positions = spread(bounds[word_ids], bounds[word_ids + 1])
    text_indices = letters.owners(starts)
    pairs = (
        text_indices[occurrences] << 32 | cues_by_word[cues_by_word >= 0][cue_positions]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    cues = pa.DictionaryArray.from_arrays(pairs & 0xFFFFFFFF, vocabulary)
    density = (
        100
        * counts
        / (letters.sum_per_text(text_indices)[pairs >> 32] + _PADDING_WORDS)
    )
    return (
        pairs >> 32,
        cues,
        np.array([counts, density], np.float32).clip(max=_SATURATION),
    )


def _extract_cue_lists(char_model: np.ndarray, block: Block) -> dict[str, pa.Array]:
    text_indices, cues, exposures = _find_cues(char_model, None, block)
    cue_records = records(
        cue=cues.dictionary_decode(), **dict(zip(_EXPOSURE_COLUMNS, exposures))
    )
    return {"cues": block.list_per_text(text_indices, cue_records)}


def _select_candidate_cues(features: DataFrame) -> DataFrame:
    """Select cues significantly overrepresented in toxic texts, given their share of all cues."""
    toxic = F.col("toxic")
    harmless = F.col("harmless")
    label = F.col("label")
    n_cues = F.size("cues")
    base_rate = features.agg(
        F.try_divide(F.sum(n_cues * label), F.sum(n_cues))
    ).scalar()
    precision = toxic / (toxic + harmless)
    log_likelihood_ratio = toxic * F.log(
        F.try_divide(precision, base_rate)
    ) + harmless * F.coalesce(
        F.log(F.try_divide(1 - precision, 1 - base_rate)), F.lit(0)
    )
    aggregates = {"toxic": F.sum(label), "harmless": F.sum(1 - label)}
    aggregates |= {f"all_{column}": F.sum(column) for column in _EXPOSURE_COLUMNS}
    return (
        features.select(label, F.inline("cues"))
        .groupBy("cue")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .filter((precision > base_rate) & (log_likelihood_ratio >= _MIN_EVIDENCE))
    )


def fit_hazards(
    text_indices: np.ndarray,
    cue_ids: np.ndarray,
    exposures: np.ndarray,
    total_exposures: np.ndarray,
    label_counts: Row,
) -> tuple[np.ndarray, float]:
    """Fit the per-cue hazards and the base hazard by expectation-maximization.

    ``text_indices``, ``cue_ids`` and ``exposures`` describe the toxic texts. ``total_exposures``
    holds per-cue totals over both labels, and ``label_counts`` holds the ``toxic`` and ``total``
    text counts. Each iteration attributes a toxic text to its cues in proportion to their hazards,
    so the hazard of a cue that only co-occurs with stronger ones decays.
    """
    n_cues = total_exposures.shape[1]
    hazards = np.bincount(cue_ids, minlength=n_cues) / (total_exposures + _SHRINKAGE)
    base_hazard = label_counts.toxic / (label_counts.total + _SHRINKAGE)
    for _ in range(_EM_ITERATIONS):
        contributions = (hazards[:, cue_ids] * exposures).sum(0)
        weights = -1 / np.expm1(
            -base_hazard - np.bincount(text_indices, contributions, label_counts.toxic)
        )
        weighted_exposures = [
            np.bincount(cue_ids, exposure * weights[text_indices], n_cues)
            for exposure in exposures
        ]
        hazards *= weighted_exposures / (total_exposures + _SHRINKAGE)
        base_hazard *= weights.sum() / (label_counts.total + _SHRINKAGE)
    return hazards, float(base_hazard)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    char_model: np.ndarray,
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on deobfuscated texts, joined on ``doc_id`` to ``labels`` (``toxic`` is 1 or 0).

    ``char_model`` comes from :func:`~panelbook.llm.deobfuscation.fit_character_model`. Training
    uses a seeded sample of whole texts that exceeds ``training_bytes`` by at most one text, which
    also bounds the model size. Examples are deduplicated, and those without a label or text are
    dropped. If there are no toxic examples, every score is 0.
    """
    char_model_bc = docs.sparkSession.sparkContext.broadcast(char_model)
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    labelled = lookup(
        with_sampling_key(docs, "doc_id"), binary_labels.distinct(), ["doc_id"]
    )
    sample = sample_examples(labelled, training_bytes, per_label=False)
    schema = "cues array<struct<cue: string, uses: float, density: float>>"
    features = with_text_metrics(
        sample, lambda: partial(_extract_cue_lists, char_model_bc.value), schema
    )
    features = stage(
        features.select(F.xxhash64("text").alias("text"), "label", "cues"), "cues"
    )
    is_toxic = F.col("label") == 1
    labels = features.agg(
        F.count_if(is_toxic).alias("toxic"), F.count("*").alias("total")
    ).first()
    pairs = (
        features.filter(is_toxic)
        .select("text", F.inline("cues"))
        .join(_select_candidate_cues(features).drop("toxic", "harmless"), "cue")
        .toArrow()
        .sort_by([("cue", "ascending"), ("text", "ascending")])
    )
    cues = pairs["cue"].combine_chunks().dictionary_encode()
    cue_ids = cues.indices.to_numpy()
    first_indices = np.unique(cue_ids, return_index=True)[1]
    exposures = np.array([pairs[column].to_numpy() for column in _EXPOSURE_COLUMNS])
    total_exposures = np.array(
        [
            pairs[f"all_{column}"].to_numpy()[first_indices]
            for column in _EXPOSURE_COLUMNS
        ]
    )
    text_indices = np.unique(pairs["text"].to_numpy(), return_inverse=True)[1]
    hazards = fit_hazards(text_indices, cue_ids, exposures, total_exposures, labels)
    return ToxicityModel(char_model, cues.dictionary, *hazards)


def _score_block(model_params: tuple, block: Block) -> dict[str, object]:
    char_model, vocabulary, hazards, base_hazard = model_params
    text_indices, cues, exposures = _find_cues(char_model, vocabulary, block)
    contributions = (hazards[:, cues.indices.to_numpy()] * exposures).sum(0)
    is_reported = contributions >= _MIN_REPORTED_HAZARD
    return {
        "score": -np.expm1(
            -base_hazard - np.bincount(text_indices, contributions, len(block))
        ),
        "cues": block.list_per_text(
            text_indices[is_reported], cues.filter(is_reported).dictionary_decode()
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Deobfuscate each full text and add ``score``, the probability that it is toxic.

    Also adds ``cues``, the cues that contribute noticeably to the score. Scores depend only on the
    text, so duplicate rows get identical scores. Null and empty texts get only the base hazard.
    Existing columns with these names are overwritten. Empty input returns an empty DataFrame.
    """
    model_params = model.characters, model.cues, model.hazards, model.base_hazard
    model_bc = docs.sparkSession.sparkContext.broadcast(model_params)
    schema = "score double, cues array<string>"
    return with_text_metrics(
        docs, lambda: partial(_score_block, model_bc.value), schema
    )
