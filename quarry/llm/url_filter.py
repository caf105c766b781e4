"""Judging URLs by a list of host and path rules and by patterns for unwanted sites.

Every rule is a regular expression, indexed by the one of its literal tokens that the URLs
contain least often.  The tokens of a URL fetch the rules to try, and only those run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

#: Listed hosts and paths: a rule covers the host with its subdomains, and paths that start so.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
          "com/de/": "block"}
#: Words in host names of sites that are blocked where no listed rule applies.
UNWANTED = ("adult", "bets", "casino", "pills", "porn", "spam", "track", "xxx")
TOKEN = "[^0-9a-z]+"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, listed: dict[str, str] | None = None,
               unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Rules as rows: rule (null for a pattern), verdict, pattern over host and path, and tokens.

    A listed rule may end inside a word of the path, so its last token counts only if a
    separator follows it.
    """
    listed = LISTED if listed is None else listed
    rule = F.explode(F.create_map(*[F.lit(x) for item in listed.items() for x in item])).alias("rule", "verdict")
    rules = spark.range(1).select(rule).select(
        "rule", "verdict", F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), "rule", F.lit(r"\E")).alias("pattern"),
        F.split(F.regexp_replace("rule", "[0-9a-z]+$", ""), TOKEN).alias("tokens"))
    word = F.explode(F.array(*[F.lit(x) for x in unwanted])).alias("word")
    patterns = spark.range(1).select(word).select(
        F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"),
        F.concat(F.lit(r"^(?:[^/]*[.-])?"), "word", F.lit(r"[.-][^/]*(?:/|$)")).alias("pattern"),
        F.array("word").alias("tokens"))
    return (rules.unionByName(patterns).withColumn("tokens", F.filter("tokens", lambda token: token != ""))
            .withColumn("rule_id", F.xxhash64("pattern")))


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path, rule and verdict of each distinct host and path in ``urls`` that a rule fits.

    The longest listed rule wins, "block" between equals; patterns count only where no listed
    rule fits.  Rules without a literal token are tried on every URL.  ``rules`` is as large as
    the rule list and not as the data; Spark broadcasts it if it is small.
    """
    distinct = urls.select("host", "path").distinct()
    tokens = distinct.select("host", "path", F.explode(F.array_distinct(F.concat(
        F.split(F.concat("host", "path"), TOKEN), F.array(F.lit(""))))).alias("token"))
    literal = rules.select("rule_id", F.explode_outer("tokens").alias("token")).fillna("", ["token"])
    found = (tokens.join(literal.select("token").distinct(), "token", "left_semi").groupBy("token").count())
    index = (literal.join(found, "token", "left").groupBy("rule_id")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
             .join(rules, "rule_id"))
    rank = F.struct(F.coalesce(F.length("rule"), F.lit(0)), F.col("verdict"), F.col("rule"))
    return (tokens.join(index, "token").where(F.expr("concat(host, path) RLIKE pattern"))
            .groupBy("host", "path").agg(F.max(rank).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") of every page.

    ``rule`` is null where no listed rule fits; such pages are blocked if their host has an
    unwanted word, and allowed otherwise.
    """
    host, path = url_parts()
    pages = read_table(spark, tables_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    judged = judge_urls(pages, rule_table(spark))
    return (pages.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
