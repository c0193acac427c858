"""Lasting results at a place the caller names, replaced in one step.

Every publication writes its tables into a new folder below the place, and
then adds one small file to the place's list of versions. That file appears at
once or not at all, so a job stopped at any point leaves the version before in
force, and a rerun replaces it whole. Readers that started on an older version
can finish; nothing is deleted here.

    place/versions/            one line of JSON for each finished publication
    place/tables-<version>/<name>/    the tables of one publication
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "number long, version string"


def publish(place: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> str:
    """Write the tables as the place's new version and return that version's folder.

    A table named in ``partition_by`` is partitioned by those columns. Its rows
    are first dealt by them into files of even size, so a partition with many
    rows spreads over several files and tasks, and a small one has a single file.
    """
    place, version = place.rstrip("/"), uuid.uuid4().hex
    for name, table in tables.items():
        columns = (partition_by or {}).get(name, ())
        if columns:
            table = table.hint("rebalance", *columns)
        table.write.partitionBy(*columns).parquet(f"{place}/tables-{version}/{name}")
    spark = next(iter(tables.values())).sparkSession
    number = latest_version(spark, place)[0] + 1
    line = spark.createDataFrame([(number, version)], VERSIONS)
    line.coalesce(1).write.mode("append").json(f"{place}/versions")
    return f"{place}/tables-{version}"


def latest_version(spark: SparkSession, place: str) -> tuple[int, str | None]:
    """Number and name of the version in force at a place; 0 and None when nothing was published there."""
    try:
        versions = spark.read.schema(VERSIONS).json(f"{place}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return versions.orderBy(F.desc("number"), "version").first() or (0, None)


def read_published(spark: SparkSession, place: str, name: str, like: DataFrame | None = None) -> DataFrame:
    """One table of the version in force, with the columns and types of ``like`` if given."""
    place = place.rstrip("/")
    _, version = latest_version(spark, place)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {place}")
    path = f"{place}/tables-{version}/{name}"
    return spark.read.parquet(path) if like is None else spark.read.schema(like.schema).parquet(path).select(*like.columns)
