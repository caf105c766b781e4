"""Country-code enrichment of comma-separated ``code,payload`` lines.

The code is replaced by its country name from a small dictionary, with a default for
unknown codes.  Matching is exact: case and surrounding spaces matter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_fields
from quarry.session import input_tag, read_table, work_dir
from quarry.sinks.files import write_parquet

log = logging.getLogger(__name__)

# Country code -> country name, and the name used for every other code.
COUNTRY_NAMES = {"cn": "中国", "us": "美国", "jp": "日本"}
OTHER_COUNTRY = "其他"


def enrich_codes(spark: SparkSession, coded: DataFrame,
                 names: dict[str, str] = COUNTRY_NAMES,
                 default: str = OTHER_COUNTRY) -> tuple[DataFrame, Observation]:
    """line_id, code, name, payload for lines that are not NULL and contain a comma.

    The dictionary is a small table joined with a broadcast hint: Spark ships it once per
    executor and the lookup is a hash probe.  Its size is the literal dictionary, so the
    broadcast is bounded.  The observation reports ``skipped_lines`` once computed.
    """
    dictionary = spark.createDataFrame(list(names.items()), "code STRING, dict_name STRING")
    obs = Observation("country_name_enrichment")
    usable = F.col("line").isNotNull() & F.col("line").contains(",")
    lines = coded.observe(obs, F.count_if(~F.coalesce(usable, F.lit(False))).alias("skipped_lines"))
    parts = split_fields(F.col("line"), ",")
    parsed = lines.where(usable).select("line_id", F.get(parts, 0).alias("code"),
                                        F.get(parts, 1).alias("payload"))
    joined = parsed.join(F.broadcast(dictionary), "code", "left")
    return joined.select("line_id", "code",
                         F.coalesce(F.col("dict_name"), F.lit(default)).alias("name"),
                         "payload"), obs


def country_name_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coded line with its country name and payload; logs how many lines were skipped.

    The result is stored, so that lines are counted in the pass that writes it.
    """
    out, seen = enrich_codes(spark, read_table(spark, tables_dir, "coded_lines"))
    out = write_parquet(out, work_dir(spark, "outputs", "country_names", input_tag(tables_dir)))
    log.warning("%d coded lines skipped: NULL or without a comma", seen.get["skipped_lines"])
    return out


def records_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of coded lines per country name."""
    out, _ = enrich_codes(spark, read_table(spark, tables_dir, "coded_lines"))
    return out.groupBy("name").agg(F.count(F.lit(1)).alias("cnt"))
