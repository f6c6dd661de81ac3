"""Writing job results.

``replace_table`` swaps a whole output table for a new result; ``replace_partitions``
rewrites only the partitions present in the result.  Both write through Spark's
own writers, so every executor writes its part in parallel and no rows pass
through the driver.  Neither touches the rows that a table has before all new
ones are written, so a job that fails halfway leaves the old table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that names the folder job outputs go to; Spark's warehouse
# folder is used when it is unset.
OUTPUT_DIR_CONF = "spark.footfall.outputDir"


@dataclass(frozen=True)
class TableTarget:
    """Where an output table lives: a folder in a columnar format, or a JDBC table.

    A JDBC overwrite drops and recreates the table and is not atomic: a job that
    fails halfway can leave a partial table behind, so rerun it to completion.
    """

    path: str | None = None
    fmt: str = "parquet"
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            reader = spark.read.format("jdbc").option("url", self.jdbc_url).option(
                "dbtable", self.jdbc_table
            )
            for k, v in self.properties.items():
                reader = reader.option(k, v)
            return reader.load()
        return spark.read.format(self.fmt).load(self.path)


def output_root(spark: SparkSession) -> str:
    """The folder job outputs are written under, from the session's settings."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def default_target(spark: SparkSession, name: str) -> TableTarget:
    return TableTarget(path=f"{output_root(spark)}/{name}")


def standby_path(target: TableTarget) -> str:
    """Where the rows that ``replace_table`` last replaced stay until it runs again."""
    return f"{target.path.rstrip('/')}.standby"


def _swap(spark: SparkSession, path: str, standby: str) -> None:
    """Exchange the names of two folders; without a folder at ``path``, ``standby`` takes that name."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def rename(old: str, new: str) -> None:
        if not files.rename(folder(old), folder(new)):
            raise OSError(f"could not rename {old} to {new}")

    if not files.exists(folder(path)):
        rename(standby, path)
        return
    aside = f"{path}.{uuid.uuid4().hex}"
    rename(path, aside)
    try:
        rename(standby, path)
    except Exception:
        rename(aside, path)
        raise
    rename(aside, standby)


def replace_table(df: DataFrame, target: TableTarget) -> None:
    """Replace the whole content of ``target`` with ``df`` (not merged).

    The new rows are written to a folder of their own beside the table, which
    then takes the table's name.  If the write fails, the table keeps its rows.
    The replaced rows stay in ``standby_path`` until the next replacement, so
    ``df`` may read the table it replaces.
    """
    if target.jdbc_url:
        writer = df.write.format("jdbc").mode("overwrite").option("url", target.jdbc_url).option(
            "dbtable", target.jdbc_table
        )
        for k, v in target.properties.items():
            writer = writer.option(k, v)
        writer.save()
        return
    df.write.mode("overwrite").format(target.fmt).save(standby_path(target))
    _swap(df.sparkSession, target.path.rstrip("/"), standby_path(target))


def _files_of(spark: SparkSession, target: TableTarget, partition: str) -> set[str]:
    """The data files in one partition folder of ``target``; none if there is no such folder."""
    try:
        return set(spark.read.format(target.fmt).load(f"{target.path}/{partition}").inputFiles())
    except AnalysisException:
        return set()


def replace_partitions(df: DataFrame, target: TableTarget, partition_by: str, values: Sequence[object]) -> None:
    """Rewrite the partitions ``values`` of ``target`` and no others.

    A partition that ``df`` has no rows for is left empty: Spark's dynamic
    overwrite keeps its old files, so an empty result is written over them.
    """
    folders = [f"{partition_by}={value}" for value in values]
    before = {f: _files_of(df.sparkSession, target, f) for f in folders}
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .format(target.fmt)
        .save(target.path)
    )
    nothing = df.where(F.lit(False)).drop(partition_by)
    for f in folders:
        after = _files_of(df.sparkSession, target, f)
        if not after or after & before[f]:
            nothing.write.mode("overwrite").format(target.fmt).save(f"{target.path}/{f}")
