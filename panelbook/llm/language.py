"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts, up to a maximum order. A
byte is encoded in the longest known context. If it was never seen in that context, the model
escapes to the next shorter one and excludes the bytes already ruled out. The escape count is the
number of distinct bytes seen in the context (Moffat's method C, with exclusion). The model is not
updated during scoring, and the language with the shortest code length is predicted.

Byte n-grams are packed into integers: a leading 1 as a sentinel, followed by the bytes. The empty
n-gram is 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelbook.llm.blocks import Block, iter_block_slices, with_text_metrics
from panelbook.llm.seeded_order import with_sampling_key, sample_examples
from panelbook.scratch import stage

UNDETERMINED = "und"
ORDER = 4
TRAINING_BYTES = 8 << 20

_MAX_ORDER = 6
_EMPTY_NGRAM = 1


@dataclass(frozen=True)
class ContextTrees:
    """A fitted PPM model: a table of ``lang``, ``node``, ``byte_bits`` and ``escape_bits``.

    A node is a packed byte n-gram. ``byte_bits`` is the code length of its last byte given the
    preceding bytes. ``escape_bits`` is the cost of escaping from the node, as a context, to the
    context without its first byte. Either may be null.
    """

    nodes: DataFrame
    order: int


def _extract_ngrams(block: Block, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with up to ``order`` bytes of context from its text.

    Separators between texts get the empty n-gram.
    """
    data = block.data.astype(np.int64)
    ngrams = data | 1 << 8 * (order + 1)
    for lag in range(1, order + 1):
        ngrams[lag:] |= data[:-lag] << 8 * lag
    for offset in range(order):
        positions = block.bounds[:-1] + offset
        positions = positions[positions < block.bounds[1:]]
        ngrams[positions] = _ngram_suffix(ngrams[positions], offset + 1)
    ngrams[block.bounds[1:] - 1] = _EMPTY_NGRAM
    return ngrams


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & sentinel - 1 | sentinel


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], language))
            for rows in iter_block_slices(texts):
                ngrams, counts = np.unique(
                    _extract_ngrams(Block(texts[rows]), order), return_counts=True
                )
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def fit_context_trees(
    examples: DataFrame, order: int = ORDER, training_bytes: int = TRAINING_BYTES
) -> ContextTrees:
    """Fit one context tree per ``lang`` on the ``text`` of its examples.

    Training uses a seeded sample of whole texts. ``training_bytes`` is split evenly across the
    languages, and each may exceed its share by at most one text. The trees are not pruned, but each
    byte adds at most ``order + 1`` nodes, which bounds the model size. Duplicate examples count
    once, and examples without a language or text are ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {_MAX_ORDER}.")
    labelled = with_sampling_key(examples, F.col("lang").cast("string").alias("label"))
    sample = sample_examples(labelled, training_bytes, per_label=True)
    longest_ngrams = sample.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    ngram = F.col("gram")
    sentinel = F.col("lead")
    count = F.col("count")
    sentinels = F.array(
        *[F.lit(1 << 8 * length).cast("long") for length in range(1, order + 2)]
    )
    context_window = Window.partitionBy("lang", "context")
    ngrams = (
        longest_ngrams.withColumn("lead", F.explode(sentinels))
        .filter(ngram >= sentinel)
        .groupBy("lang", "lead", (ngram % sentinel + sentinel).alias("gram"))
        .agg(F.sum(count).alias("count"))
        .withColumn("context", F.shiftright(ngram, 8))
        .withColumn("weight", F.sum(count + 1).over(context_window))
        .withColumn("chance", count / F.col("weight"))
    )
    return ContextTrees(
        stage(_compute_code_lengths(stage(ngrams, "grams")), "trees"), order
    )


def _compute_code_lengths(ngrams: DataFrame) -> DataFrame:
    """Compute the byte and escape code lengths of every tree node.

    A context is followed by at most 256 distinct bytes, so every group stays small.
    """
    sentinel = F.shiftright("lead", 8)
    suffixes = ngrams.select(
        "lang", F.col("gram").alias("shorter"), F.col("chance").alias("ruled")
    )
    excluded_prob = F.sum(F.coalesce("ruled", F.lit(1 / 256)))
    # Exclusion rescales all remaining bytes of the shorter context by the same factor, so that
    # factor is folded into the escape probability.
    escape_prob = F.try_divide(F.count("*") / F.max("weight"), 1 - excluded_prob)
    contexts = (
        ngrams.withColumn("shorter", F.col("gram") % sentinel + sentinel)
        .join(suffixes, ["lang", "shorter"], "left")
        .groupBy("lang", F.col("context").alias("node"))
        .agg((-F.log2(escape_prob)).alias("escape_bits"))
    )
    byte_bits = (-F.log2("chance")).alias("byte_bits")
    byte_costs = ngrams.select("lang", F.col("gram").alias("node"), byte_bits)
    return byte_costs.join(contexts, ["lang", "node"], "full")


def _trees_to_arrays(trees: ContextTrees) -> dict[str, tuple[np.ndarray, ...]]:
    nodes = trees.nodes.fillna(0.0, ["escape_bits"]).toArrow().sort_by("node")
    columns = ("node", "byte_bits", "escape_bits")
    by_language = {
        language: nodes.filter(pc.field("lang") == language)
        for language in sorted(nodes["lang"].unique().to_pylist())
    }
    return {
        language: tuple(tree[name].to_numpy() for name in columns)
        for language, tree in by_language.items()
    }


def _lookup_code_lengths(
    tree: tuple[np.ndarray, ...], ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Return the code length in bits of the last byte of each n-gram."""
    nodes, byte_bits, escape_bits = tree

    def look_up(values: np.ndarray, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(nodes, keys).clip(max=len(nodes) - 1)
        return np.where(nodes[indices] == keys, values[indices], default)

    bits = np.zeros(len(ngrams))
    pending = ngrams != _EMPTY_NGRAM
    for length in range(order + 1, 0, -1):
        rows = np.flatnonzero(pending & (ngrams >= 1 << 8 * length))
        suffixes = _ngram_suffix(ngrams[rows], length)
        costs = look_up(byte_bits, suffixes, np.nan)
        pending[rows] = unseen = np.isnan(costs)
        costs[unseen] = look_up(escape_bits, suffixes[unseen] >> 8, 0.0)
        bits[rows] += costs
    return bits + 8 * pending


def _score_block(
    trees: dict[str, tuple], order: int, block: Block
) -> dict[str, pa.Array]:
    encoded = pa.array(_extract_ngrams(block, order)).dictionary_encode()
    ngrams, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    ngram_ids = inverse[encoded.indices.to_numpy()]
    totals = np.zeros((len(block), len(trees)))
    for i, tree in enumerate(trees.values()):
        totals[:, i] = np.add.reduceat(
            _lookup_code_lengths(tree, ngrams, order)[ngram_ids], block.bounds[:-1]
        )
    text_indices = np.repeat(np.arange(len(block)), len(trees))
    return {"code_bits": block.list_per_text(text_indices, pa.array(totals.ravel()))}


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Predict the language of each document from its full text. Adds:

    - ``code_bits``: a map from each trained language to the exact code length of the text.
    - ``lang_pred``: the language with the shortest code length, with ties broken by name.
    - ``score``: the posterior probability of that language under a uniform prior.

    Results depend only on the text, so duplicate rows get identical results. A text that is null or
    has no letters is labelled ``und`` with score 0, as is every text if the model has no languages.
    Existing columns with these names are overwritten. Empty input produces empty output.
    """
    tree_arrays = _trees_to_arrays(trees)
    order = trees.order
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(tree_arrays)
    scored = with_text_metrics(
        docs,
        lambda: partial(_score_block, broadcast_trees.value, order),
        "code_bits array<double>",
    )
    languages = F.lit(list(tree_arrays)).cast("array<string>")
    bits = F.col("code_bits")
    min_bits = F.array_min(bits)
    has_prediction = min_bits.isNotNull() & F.col("text").rlike(r"\p{L}")
    best_language = F.get(languages, (F.array_position(bits, min_bits) - 1).cast("int"))
    normalizer = F.aggregate(
        bits, F.lit(0.0), lambda acc, length: acc + 2 ** (min_bits - length)
    )
    return (
        scored.withColumn(
            "lang_pred", F.when(has_prediction, best_language).otherwise(UNDETERMINED)
        )
        .withColumn("score", F.when(has_prediction, 1 / normalizer).otherwise(0.0))
        .withColumn("code_bits", F.map_from_arrays(languages, bits))
    )
