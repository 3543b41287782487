"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelbook.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "nul\0byte and\x1cseparator and no-break space",
    "ÄÖÜ İstanbul ǅ ß 😀 😀 漢字 é́",
    "12 34 #*$%&|<> 56",
    "a" * 3000,
]


def generate_text(seed: int, num_words: int, consonants: str = "bdfgklmnprst") -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        syllables = range(rng.randint(1, 4))
        return "".join(rng.choice(consonants) + rng.choice("aeiou") for _ in syllables)

    return "".join(
        generate_word() + rng.choice([" "] * 11 + [".\n"]) for _ in range(num_words)
    ).strip()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from literal rows, with at most three partitions."""
    return create_small_table(spark, rows, schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs starting at 0, all with the same language and source."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus some with edge-case names or types."""
    edge_case_columns = {
        "a.b `c`": F.lit(1),
        "tags": F.create_map(F.lit("k"), F.lit(1)),
        "_rest": F.lit(2),
    }
    return df.withColumns(
        {**dict.fromkeys(names, F.lit("clutter")), **edge_case_columns}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect a small DataFrame into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
