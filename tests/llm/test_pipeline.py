"""The corpus pipeline on small tables: what each stage drops, and a run that stops."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from alignkit.llm.decontamination import without_leaks
from alignkit.llm.simhash import one_of_each
from alignkit.llm.tables import BENCHMARK, DOCUMENTS, LABELS

ITEM = "the small river runs past seven quiet mills before it meets the grey harbour of the old northern town"


def prose(seed: int, size: int = 150) -> str:
    """Invented words, different for each seed."""
    return " ".join(f"w{(i * i * 31 + i * seed * 17 + seed) % 9973}" for i in range(size))


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, None, None) for i, text in rows], DOCUMENTS).repartition(3)


@pytest.fixture
def root(spark, tmp_path) -> str:
    spark.createDataFrame([(1, ITEM), (2, None)], BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_rows_are_dropped_by_id_and_text(spark, root):
    rows = [(1, prose(1)), (5, prose(1)), (5, prose(2)), (None, prose(3)), (None, prose(3)), (7, prose(4)), (7, prose(4)), (8, None), (9, "")]
    kept = one_of_each(spark, table(spark, rows), root)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter([prose(1), prose(2), prose(3), prose(4), ""])
    leaking = f"{prose(1)} {ITEM} {prose(2)}"
    rows = [(5, leaking), (5, prose(2)), (None, leaking), (None, prose(3)), (7, prose(4)), (7, prose(4)), (8, None)]
    kept = without_leaks(spark, table(spark, rows), root)
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(row for row in rows if row[1] != leaking)
    for stage in (one_of_each, without_leaks):
        assert stage(spark, table(spark, rows).limit(0), root).count() == 0


def test_a_stopped_run_goes_on_where_it_was(spark, root, monkeypatch):
    table(spark, [(i, prose(i)) for i in range(1, 9)] + [(9, prose(1)), (10, "too short")]).write.parquet(f"{root}/documents.parquet")
    stages, ran = corpus_pipeline.STAGES, []

    def watched(name, stage, fails):
        def run(spark, docs, tables_dir):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(spark, docs, tables_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, fails=i == 3) for i, stage in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, root, f"{root}/out")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage, fails=False) for stage in stages])
    pieces = corpus_pipeline.run(spark, root, f"{root}/out")
    names = [name for name, _ in stages]
    assert ran == names[:4] + names[3:]
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} in ({*range(1, 9)}, {*range(2, 10)})
