"""Select documents without shuffling text or relying on unique ids or particular column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelbook.llm.columns import get_all_columns
from panelbook.operators.joins import lookup
from panelbook.scratch import stage

# A composite key of two hashes that identifies distinct rows. The first depends only on ``doc_id``,
# unless that is null, so seeded orderings based on it stay stable when a column is added.
ID_HASH, ROW_HASH = IDENTITY = ("_id_hash", "_row_hash")

_COPIES_PER_BUNDLE = 256


def filter_by_text_metrics(
    docs: DataFrame,
    add_metrics: Callable[[DataFrame], DataFrame],
    condition: str | Column,
) -> DataFrame:
    """Filter rows on metrics that ``add_metrics`` derives from the text, preserving the schema."""
    packed = docs.select(
        "text", F.struct(*get_all_columns(docs.drop("text"))).alias("_rest")
    )
    filtered = add_metrics(packed).filter(condition)
    return filtered.select("text", "_rest.*").select(*get_all_columns(docs))


def _identity_hashes(df: DataFrame) -> list[Column]:
    # Casting to string makes every type hashable. xxhash64 skips nulls, so hash null flags too.
    columns = get_all_columns(df)
    hash_inputs = [
        *[column.cast("string") for column in columns],
        *map(F.isnull, columns),
    ]
    id_hash = F.when(
        F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("string"))
    )
    return [
        F.coalesce(id_hash, F.xxhash64(F.lit(ID_HASH), *hash_inputs)).alias(ID_HASH),
        F.xxhash64(*hash_inputs).alias(ROW_HASH),
    ]


class DocumentIndex:
    """A narrow index of a document table that is cheap to filter, sort and sample.

    ``entries`` is a materialized table with one row per distinct document: its ``IDENTITY`` key,
    the ``facts`` columns and its number of ``copies``. Duplicate rows are interchangeable, so
    callers make decisions on the entries and :meth:`apply` joins them back to the documents.
    """

    def __init__(self, docs: DataFrame, *facts: Column) -> None:
        self._docs = docs
        metadata = docs.select(*_identity_hashes(docs), *facts)
        counts = metadata.groupBy(*metadata.columns).agg(F.count("*").alias("copies"))
        self.entries = stage(counts, "ledger")
        self._most_copies = self.entries.agg(F.max("copies")).first()[0] or 1

    def occurrences(self) -> DataFrame:
        """Return one entry per input row, numbering duplicates with a zero-based ``copy`` index."""
        copies, start = F.col("copies"), F.col("copy")
        singletons = self.entries.filter(copies == 1).withColumn(
            "copy", F.lit(0).cast("long")
        )
        if self._most_copies == 1:
            return singletons.drop("copies")
        # Explode in two steps so that a heavily duplicated row is expanded across many tasks.
        bundle_starts = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_BUNDLE))
        copy_indices = F.sequence(
            start, F.least(start + _COPIES_PER_BUNDLE, copies) - 1
        )
        duplicates = (
            self.entries.filter(copies > 1)
            .withColumn("copy", F.explode(bundle_starts))
            .repartition(*IDENTITY, "copy")
            .withColumn("copy", F.explode(copy_indices))
        )
        return singletons.unionByName(stage(duplicates, "copies")).drop("copies")

    def apply(self, decisions: DataFrame, *columns: str) -> DataFrame:
        """Return one document per row of ``decisions``, with that row's ``columns`` added."""
        docs = self._docs
        payload = F.struct(*get_all_columns(docs.drop(*columns)))
        keyed_docs = docs.select(*_identity_hashes(docs), payload.alias("_document"))
        if self._most_copies > 1:
            keyed_docs = keyed_docs.dropDuplicates(list(IDENTITY))
        # Decisions grow with the corpus, so they are never broadcast. A shuffle hash join streams
        # the texts without sorting them.
        build_side = stage(decisions.select(*IDENTITY, *columns), "decisions").hint(
            "shuffle_hash"
        )
        # The skew-aware join costs an extra shuffle, so use it only for heavily duplicated rows.
        join = lookup if self._most_copies > _COPIES_PER_BUNDLE else DataFrame.join
        return join(build_side, keyed_docs, list(IDENTITY)).select(
            "_document.*", *columns
        )
