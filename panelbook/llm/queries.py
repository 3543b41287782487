"""Predefined queries that run the corpus operators over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``benchmark`` (item_id, text). Every query takes ``(spark, folder)`` and processes all rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.llm.decontamination import find_contamination
from panelbook.llm.deobfuscation import fit_character_model
from panelbook.llm.language import fit_context_trees, identify_languages
from panelbook.llm.mixing import MixtureConfig, count_words, mix_sources
from panelbook.llm.repetition import evaluate_repetition
from panelbook.llm.secret_scan import (
    BASE_PATTERNS,
    SECRET_KINDS,
    NOVEL_KIND,
    find_secrets,
    build_identifier_dictionary,
)
from panelbook.llm.sharding import assign_shards
from panelbook.llm.simhash import group_near_duplicates
from panelbook.llm.token_counts import count_tokens_by_section
from panelbook.llm.toxicity import fit_toxicity_model, score_toxicity
from panelbook.scratch import stage
from panelbook.sources.tables import table_path

NUM_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
MIXTURE_CONFIG = MixtureConfig(
    domains={
        "web": [f"src{i}" for i in range(10)],
        "news": [f"src{i}" for i in range(10, 15)],
        "books": [f"src{i}" for i in range(15, 18)],
        "science": [f"src{i}" for i in range(18, 20)],
    },
    weights={
        "domain": {"web": 8, "news": 4, "books": 4, "science": 3},
        "lang": {"en": 6, "de": 2, "es": 2, "fr": 2},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with all of its columns, so that jobs can pass extra columns through."""
    return spark.read.parquet(table_path(folder, table_name))


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = evaluate_repetition(_read_documents(spark, folder))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    share_columns = [name for name in evaluated.columns if name.endswith("_share")]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by", *share_columns
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document sampled under ``MIXTURE_CONFIG``, with its epoch, size and leaf."""
    docs = _read_documents(spark, folder, "lang", "source")
    doc_sizes = stage(docs.withColumn("n_tokens", count_words()).drop("text"), "sizes")
    return mix_sources(doc_sizes, MIXTURE_CONFIG, F.col("n_tokens"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, folder, "lang")
    predictions = identify_languages(
        docs.drop("lang"), fit_context_trees(docs.filter(~_is_held_out()))
    )
    code_bits = F.try_element_at("code_bits", F.col("lang_pred")).alias("code_bits")
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score", code_bits)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    docs = _read_documents(spark, folder)
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(
        docs, labels.filter(~_is_held_out()), fit_character_model(docs)
    )
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(), "score", predicted)


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-sentence token counts with document totals. An empty document yields one row."""
    token_counts = count_tokens_by_section(
        _read_documents(spark, folder), TOKENIZER_FILE
    )
    doc_columns = ["doc_id", "n_tokens", "n_crossing"]
    sentences = token_counts.select(
        *doc_columns, F.posexplode_outer("sections").alias("sentence", "span")
    )
    return sentences.select(
        *doc_columns, "sentence", "span.start", "span.end", "span.tokens"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return find_contamination(_read_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(spans, ",").alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(_read_documents(spark, folder))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a base-pattern digest.

    A span covers the whole match, so an assignment's span starts at its keyword.
    """
    docs = _read_documents(spark, folder)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def count_findings(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def to_sortable_span(finding: Column) -> Column:
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end).alias(
            "span"
        )
        return F.struct(
            finding.match_start,
            F.array_position(F.lit(list(SECRET_KINDS)), finding.kind),
            span,
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    return find_secrets(docs, build_identifier_dictionary(docs)).select(
        "doc_id",
        *map(count_findings, BASE_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings(NOVEL_KIND),
    )


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, stored size (text plus length field) and checksum.

    Shards are balanced by row count (``law`` is ``rows``), so assignments are not stable as the
    dataset grows and ``grown_shard`` is always null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    with_metadata = _read_documents(spark, folder, "source").withColumns(
        {"size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text)}
    )
    return assign_shards(stage(with_metadata.drop("text"), "sizes"), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
