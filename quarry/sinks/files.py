"""File and catalog sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table.

    Reading the written table back cuts the lineage: later steps and retries start from
    durable files instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a complete table stands at ``path``: a write that broke off leaves no marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_partitioned(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` with one folder per value of ``column`` (replacing it) and return the table.

    Rows are gathered by value first, for few files; large values are split over tasks.
    """
    df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One text line per row from a string column; replaces earlier output.

    A line feed inside a text is written as ESC n, and ESC as ESC e, so that ``read_text_lines`` gets
    every text back as it was.  Texts without these characters are written as they are.
    """
    text = F.replace(F.replace(F.col(column), F.lit("\x1b"), F.lit("\x1be")), F.lit("\n"), F.lit("\x1bn"))
    df.select(text.alias("value")).write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row; NULL fields are written as nulls, not dropped."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def write_by_key(df: DataFrame, key: str, path: str) -> None:
    """One folder per distinct ``key`` value (``<key>_folder=value``).

    Rows are gathered by key first, so a key has one file; a key whose rows are measured to be more than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is written by several tasks.  ``key`` itself stays a column of the files, so it reads back with its own type.
    The folder of an empty text is ``-``, and texts of dashes alone get one more.
    """
    name = F.col(key).cast("string")
    folder = F.when(name.rlike("^-*$"), F.concat(F.lit("-"), name)).otherwise(name)
    (df.withColumn(f"{key}_folder", folder).hint("rebalance", F.col(key))
     .write.mode("overwrite").partitionBy(f"{key}_folder").parquet(path))


def save_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Save as a managed catalog table, replacing it; returns the table read by name."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.read.table(name)
