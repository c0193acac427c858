"""Published tables are replaced whole, and a publication that stops leaves the one before in force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from alignkit.plans.evaluation import evaluation_records, math_eval_accuracy
from alignkit.sources.published import latest_version, publish, read_published


def test_a_rerun_replaces_and_a_stop_keeps(spark, tmp_path):
    place = f"{tmp_path}/results/"
    with pytest.raises(FileNotFoundError):
        read_published(spark, place, "rows", spark.range(1))
    for size in (5, 3):
        publish(place, {"rows": spark.range(size), "sizes": spark.range(1)})
        assert read_published(spark, place, "rows", spark.range(1)).count() == size
    before = latest_version(spark, place)
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(place, {"rows": spark.range(7), "sizes": broken})
    assert latest_version(spark, place) == before
    assert read_published(spark, place, "rows", spark.range(1)).count() == 3


def test_partitioned_and_empty_tables_keep_their_types(spark, tmp_path):
    rows = spark.createDataFrame([(1, "run:1", 2.5), (2, "a/b c", None), (3, None, 0.5)], "id long, model string, x double")
    for table in (rows, rows.limit(0)):
        publish(f"{tmp_path}/t", {"rows": table}, {"rows": ["model"]})
        got = read_published(spark, f"{tmp_path}/t", "rows", table)
        assert got.schema == table.schema and sorted(got.collect()) == sorted(table.collect())


def test_evaluation_rerun_repeats_no_row_and_agrees_with_accuracy(spark, sf001, tmp_path):
    first = evaluation_records(spark, sf001, f"{tmp_path}/eval").count()
    records = evaluation_records(spark, sf001, f"{tmp_path}/eval")
    accuracy = math_eval_accuracy(spark, sf001)
    assert records.count() == first == records.select("response_id").distinct().count()
    sums = records.groupBy("run_id", "phase").agg(F.sum("reward").cast("long").alias("correct"), F.count("*").alias("total"))
    assert sorted(sums.collect()) == sorted(accuracy.select("run_id", "phase", "correct", "total").collect())
    written = read_published(spark, f"{tmp_path}/eval", "accuracy", accuracy)
    assert sorted(written.collect()) == sorted(accuracy.collect())
