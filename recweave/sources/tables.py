"""Reading the raw tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recweave.sources.schemas import SCHEMAS, schema_of


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that Spark would read it from."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists there and is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(target) and store.getFileStatus(target).isDirectory()


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``, or the folder ``<folder>/<name>`` where only that exists."""
    folder, spark = folder.rstrip("/"), SparkSession.active()
    single, whole = f"{folder}/{name}.parquet", f"{folder}/{name}"
    return whole if not path_exists(spark, single) and path_exists(spark, whole) else single


def require_columns(spark: SparkSession, folder: str, name: str, columns: tuple[str, ...]) -> None:
    """Fail if a table's own files lack one of ``columns``; the declared schema would fill it with nulls."""
    present = {c.lower() for c in spark.read.parquet(table_path(folder, name)).columns}
    if missing := [c for c in columns if c not in present]:
        raise ValueError(f"{name} has no column {', '.join(missing)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor: ``Tables(spark, folder).interactions`` reads on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
