"""File sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("value", StringType(), True)])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text folder as one string column ``value``, one row per line.

    The schema is declared, not inferred; unlike the CSV reader, quotes and separators
    inside lines are left alone.  Lines are split on '\\n' only, so a '\\r' or spaces at
    the end of a line are kept.  ESC n stands for a line feed inside a text and ESC e for ESC, as
    ``write_text_lines`` writes them.
    """
    lines = spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)
    text = F.replace(F.replace("value", F.lit("\x1bn"), F.lit("\n")), F.lit("\x1be"), F.lit("\x1b"))
    return lines.select(text.alias("value"))


def read_parquet_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Read a Parquet folder with its own schema and name it as a session view.

    The view replaces one of the same name, so reruns in a session do not fail.
    """
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def inline_lines(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """A small literal list of lines as a one-column table (for examples and tests)."""
    return spark.createDataFrame([(x,) for x in lines], LINE_SCHEMA)
