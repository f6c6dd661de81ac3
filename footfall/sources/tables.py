"""Reading the app's source tables.

Tables come either from a folder of landed columnar files (one ``<name>.parquet``
file or folder per table) or straight from the app's database over JDBC.  Every
reader checks the result against the table's declared schema before any job
uses it, so a drifted source fails fast and names itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from footfall.schemas import APP_TABLE_NAMES, SOURCE_SCHEMAS, check_schema


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declaration of ``name`` and return it in declared column order."""
    declared = SOURCE_SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


def read_source(
    spark: SparkSession,
    location: str,
    name: str,
    *,
    fmt: str = "parquet",
    layout: str = "{name}.parquet",
) -> DataFrame:
    """Read one landed table from ``location`` and check its schema.

    ``layout`` names the file or folder of a table inside ``location``.  The
    read is lazy: filters and column selections applied later reach the scan.
    """
    path = f"{location.rstrip('/')}/{layout.format(name=name)}"
    return conform(spark.read.format(fmt).load(path), name)


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    table_names: Mapping[str, str] = APP_TABLE_NAMES,
) -> DataFrame:
    """Read one table from the app's database and check its schema.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    parallel range reads instead of a single connection; use the table's
    numeric key for large logs.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_names[name])
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), name)


def read_jdbc_query(
    spark: SparkSession, url: str, sql: str, *, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the result of a query the database evaluates (filtered or aggregated there)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


class SourceTables:
    """Lazily opened, schema-checked source tables of one landing folder.

    Each table is read once per instance; reading is lazy, so opening a table
    costs one footer read and nothing else until an action runs.
    """

    def __init__(self, spark: SparkSession, location: str, *, fmt: str = "parquet",
                 layout: str = "{name}.parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.layout = layout
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(
                self.spark, self.location, name, fmt=self.fmt, layout=self.layout
            )
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None when the landing does not carry it."""
        try:
            return self[name]
        except Exception as exc:  # a missing optional log is not an error
            if _is_missing_path(exc):
                return None
            raise

    def load(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def _is_missing_path(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text
