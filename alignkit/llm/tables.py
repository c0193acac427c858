"""Readers of the document tables and the word rule that the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alignkit.sources.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id long, text string"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a folder, with its declared schema."""
    return spark.read.schema(DOCUMENTS).parquet(table_path(root, "documents"))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ``benchmark`` table of a folder, with its declared schema."""
    return spark.read.schema(BENCHMARK).parquet(table_path(root, "benchmark"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    """The ``labels`` table of a folder, with its declared schema."""
    return spark.read.schema(LABELS).parquet(table_path(root, "labels"))


def row_key() -> Column:
    """A number for a document's id and text together, never null.

    Rows with the same id but other texts, and rows without an id, can so be
    told apart; only equal rows share a key.
    """
    return F.xxhash64("doc_id", "text")


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs without space, tab, newline, VT, FF or CR (null: none).

    ``bytes.split`` breaks at exactly these six characters, where ``str.split``
    would also break at Unicode spaces.
    """
    return text.encode().split() if text else []
