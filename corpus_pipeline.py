"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``benchmark`` tables, and processes the full output of the previous stage. The first four preserve
the schema of ``docs``. See each operator for how it handles nulls, duplicates and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbook.llm.columns import get_all_columns
from panelbook.llm.decontamination import drop_contaminated
from panelbook.llm.mixing import count_words, mix_sources
from panelbook.llm.queries import MIXTURE_CONFIG, NUM_SHARDS, read_corpus_table
from panelbook.llm.repetition import drop_repetitive
from panelbook.llm.sharding import assign_shards
from panelbook.llm.simhash import drop_near_duplicates
from panelbook.scratch import job_scratch, new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive, null, empty or shorter than ten words."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents appear multiple times."""
    nested_df = docs.select(
        "doc_id", "lang", "source", F.struct(*get_all_columns(docs)).alias("whole")
    )
    return mix_sources(nested_df, MIXTURE_CONFIG, count_words("whole.text")).select(
        "whole.*"
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns so that every shard matches the overall mixture."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with job_scratch(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
