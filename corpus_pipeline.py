"""The corpus pipeline: from raw documents to packed training windows, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns of ``documents``; the last returns the pieces of packed windows.
Stages are written as Parquet and read again, so no stage recomputes an earlier
one, and a stopped run given the same folder goes on after its last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alignkit.llm.decontamination import without_leaks
from alignkit.llm.lines import without_shared_lines
from alignkit.llm.packing import pack_stage
from alignkit.llm.quality import keep_good
from alignkit.llm.simhash import one_of_each
from alignkit.llm.tables import documents
from alignkit.session import scratch_path
from alignkit.sources.published import latest_version, publish, read_published

STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", without_shared_lines),
    ("near_dedup", one_of_each),
    ("decontamination", without_leaks),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; ``out`` is the folder for their tables (default: a new shared one).

    Stages that ``out`` already holds aren't run again; name a new folder for new input.
    """
    out = out or scratch_path(spark, "corpus")
    docs = documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES):
        place = f"{out}/{number}_{name}"
        if not latest_version(spark, place)[0]:
            publish(place, {"documents": stage(spark, docs, tables_dir)})
        docs = read_published(spark, place, "documents")
    return docs
