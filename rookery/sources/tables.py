"""Reading and writing the Parquet tables of a warehouse folder.

A table is the folder ``{root}/{name}.parquet``. Writes are whole-table
(overwrite), append, or create-if-absent; a job never overwrites a table it is
reading in the same plan (it writes a new table or appends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(conf).exists(path)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_path(root, name))


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows; an empty batch still creates the table's schema only if it does not exist yet."""
    df.write.mode("append").parquet(table_path(root, name))


def write_if_absent(df: DataFrame, root: str, name: str) -> bool:
    """Write the table only when it does not exist; returns whether it wrote."""
    spark = df.sparkSession
    if table_exists(spark, root, name):
        return False
    df.write.mode("errorifexists").parquet(table_path(root, name))
    return True


def replace_partitions(df: DataFrame, root: str, name: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path(root, name)))


SWAPS = "partition_swaps"
SWAP_COLUMNS = "source string, name string, partition_column string, done boolean"


def swap_partitions(df: DataFrame, root: str, name: str, column: str) -> None:
    """Replace partitions that cannot be computed again from elsewhere.

    Spark removes the old partitions before it moves in the new ones. The new
    rows therefore stay in a folder of their own, and the swap is noted in a
    table before it begins and after it ends: ``finish_swaps`` completes one
    that was cut off.
    """
    from ..session import new_work_dir
    source = new_work_dir(df.sparkSession, "swap")
    df.write.parquet(source)
    _note_swap(df.sparkSession, root, source, name, column, False)
    _move_in(df.sparkSession, root, source, name, column)


def _note_swap(spark: SparkSession, root: str, source: str, name: str, column: str, done: bool) -> None:
    append_rows(spark.createDataFrame([(source, name, column, done)], SWAP_COLUMNS).coalesce(1), root, SWAPS)


def _move_in(spark: SparkSession, root: str, source: str, name: str, column: str) -> None:
    replace_partitions(spark.read.parquet(source), root, name, column)
    _note_swap(spark, root, source, name, column, True)


def finish_swaps(spark: SparkSession, root: str) -> None:
    """Do again every noted swap that did not end."""
    if not table_exists(spark, root, SWAPS):
        return
    swaps = spark.read.schema(SWAP_COLUMNS).parquet(table_path(root, SWAPS))
    for row in swaps.groupBy("source", "name", "partition_column").agg({"done": "max"}).filter("NOT `max(done)`").collect():
        _move_in(spark, root, row.source, row.name, row.partition_column)


def read_written(df: DataFrame, root: str, name: str) -> DataFrame:
    """Read back a table just written from ``df`` with ``df``'s schema, so an empty write reads as empty."""
    return df.sparkSession.read.schema(df.schema).parquet(table_path(root, name))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a fresh Parquet folder under the session's checkpoint folder; read it back.

    This cuts the lineage as a reliable checkpoint does (the folder is shared,
    so a lost executor's work is re-read, not recomputed), but runs the plan
    once: ``checkpoint()`` on a Dataset that is not persisted runs the plan a
    second time to write its files.
    """
    from ..session import new_work_dir
    path = new_work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
