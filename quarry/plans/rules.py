"""IP range rules: parsing, validation, de-duplication and overlap detection.

A rule line is pipe-separated; fields 2 and 3 (0-based) are the inclusive start and end
address numbers and field 6 is the province.  A rule is usable when the line has at least
7 fields, both bounds are plain digit strings of at most 4294967295, start <= end and the
province is not empty.  Usable rules with the same (lo, hi, province) are one rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_fields
from quarry.operators.ranges import range_join
from quarry.operators.sweep import running_totals, with_next
from quarry.session import input_tag, read_table, work_dir
from quarry.sinks.files import is_written, write_parquet

MAX_IPV4 = 4294967295


def _bound(text):
    # Plain ASCII digits only (no sign, no space); too long to be a long -> NULL.
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def parse_rules(rules: DataFrame) -> DataFrame:
    """rule_id, line, lo, hi, province, ok, reason (first failed check or NULL)."""
    fields = split_fields(F.col("line"), "|")
    df = rules.select("rule_id", "line", fields.alias("_f"))
    lo_raw = _bound(F.get("_f", 2))
    hi_raw = _bound(F.get("_f", 3))
    lo_ok = lo_raw.isNotNull() & (lo_raw <= MAX_IPV4)
    hi_ok = hi_raw.isNotNull() & (hi_raw <= MAX_IPV4)
    province = F.get("_f", 6)
    reason = (F.when(F.col("line").isNull() | (F.size("_f") < 7), F.lit("fields"))
              .when(~(lo_ok & hi_ok), F.lit("number"))
              .when(lo_raw > hi_raw, F.lit("order"))
              .when(province == "", F.lit("province")))
    ok = reason.isNull()
    return df.select(
        "rule_id", "line",
        F.when(ok, lo_raw).alias("lo"), F.when(ok, hi_raw).alias("hi"),
        F.when(ok, province).alias("province"), ok.alias("ok"), reason.alias("reason"))


def usable_rules(parsed: DataFrame) -> DataFrame:
    """Distinct (lo, hi, province) of the usable rules."""
    return parsed.where("ok").select("lo", "hi", "province").distinct()


def rejected_rules(parsed: DataFrame) -> DataFrame:
    """Rules that are unusable or repeat an earlier usable rule, with a reason.

    A repeat is a usable rule whose (lo, hi, province) already appeared with a smaller
    rule_id; the first of each kind is kept and gives no row.
    """
    first = Window.partitionBy("lo", "hi", "province").orderBy("rule_id")
    repeats = (parsed.where("ok")
               .withColumn("_n", F.row_number().over(first))
               .where("_n > 1")
               .select("rule_id", "line", F.lit("repeat").alias("reason")))
    bad = parsed.where("NOT ok").select("rule_id", "line", "reason")
    return bad.unionByName(repeats)


def overlapping_rules(rules: DataFrame, max_broadcast_rows: int | None = 2_000_000) -> DataFrame:
    """Pairs of distinct rules whose inclusive ranges share at least one number.

    For a pair (a, b) with a before b in (lo, hi, province) order, lo_a <= lo_b, so they
    overlap exactly when lo_b lies in [lo_a, hi_a].  That is a point-in-range join of the
    rules' starts against the rules' ranges: each overlapping pair is found once and only
    candidates sharing a bucket are compared.
    """
    starts = rules.select(F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"),
                          F.col("province").alias("province_b"))
    ranges = rules.select(F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"),
                          F.col("province").alias("province_a"))
    pairs = range_join(starts, "lo_b", ranges, lo="lo_a", hi="hi_a",
                       max_broadcast_rows=max_broadcast_rows)
    a_first = (F.struct("lo_a", "hi_a", "province_a") < F.struct("lo_b", "hi_b", "province_b"))
    return (pairs.where(a_first)
            .select("lo_a", "hi_a", "province_a", "lo_b", "hi_b", "province_b",
                    F.greatest("lo_a", "lo_b").alias("from_n"),
                    F.least("hi_a", "hi_b").alias("to_n")))


def resolve_rules(rules: DataFrame) -> DataFrame:
    """Disjoint intervals (lo, hi, status, province) that say what the rules say of each address.

    Status is ``matched`` if all rules that contain an address name one province, and
    ``ambiguous`` (province null) if they name several.  Intervals are as long as possible.

    A sweep over the rules' edges keeps, for each province, how many of its rules are open.  Where a
    province opens or closes, a second sweep keeps how many provinces are open and the sum of their
    numbers: while a single one is open, that sum is its number.  The work grows with the number of rules,
    however deeply they are nested and however wide they are.
    """
    edge = F.struct(F.col("lo").alias("at"), F.lit(1).alias("opened")), F.struct((F.col("hi") + 1).alias("at"), F.lit(-1).alias("opened"))
    edges = (rules.select("province", F.inline(F.array(*edge))).groupBy("province", "at").agg(F.sum("opened").alias("opened")))
    swept = running_totals(edges, "at", ["opened"], ["province"])
    turned = (F.col("opened_total") > 0).cast("int") - (F.col("opened_total") > F.col("opened")).cast("int")
    numbers = rules.select("province").distinct().withColumn("number", F.row_number().over(Window.orderBy("province")).cast("long"))
    turns = swept.withColumn("open", turned).where("open <> 0").join(numbers, "province")
    steps = turns.groupBy("at").agg(F.sum("open").alias("open"), F.sum(F.col("open") * F.col("number")).alias("number"))

    def state(open_: Column, number: Column) -> Column:
        """The number of the one open province, 0 for none and -1 for several."""
        return F.when(open_ == 1, number).when(open_ == 0, 0).otherwise(-1)

    totals = running_totals(steps, "at", ["open", "number"])
    now = state(F.col("open_total"), F.col("number_total"))
    before = state(F.col("open_total") - F.col("open"), F.col("number_total") - F.col("number"))
    changes = totals.where(now != before).select("at", now.alias("number"))
    return (with_next(changes, "at", "until").where("number <> 0").join(numbers, "number", "left")
            .select(F.col("at").alias("lo"), (F.col("until") - 1).alias("hi"),
                    F.when(F.col("number") > 0, "matched").otherwise("ambiguous").alias("status"), "province"))


def resolved_rules(rules: DataFrame) -> DataFrame:
    """``resolve_rules`` of the usable lines of ``rules``, resolved once and read from a stored table afterwards.

    The table is found by what the rules say, so all jobs share it, changed rules get a new one, and
    the order and ids of lines do not matter.
    """
    usable = usable_rules(parse_rules(rules))
    spark = rules.sparkSession
    digests = [F.expr(f"bit_xor(xxhash64({salt}, lo, hi, province))") for salt in (1, 2)]
    identity = "-".join(str(value or 0) for value in usable.agg(F.count("*"), *digests).first())
    path = work_dir(spark, "tables", "province_intervals", identity)
    if not is_written(spark, path):
        write_parquet(resolve_rules(usable), path)
    return spark.read.schema("lo LONG, hi LONG, status STRING, province STRING").parquet(path)


# ---- table jobs -------------------------------------------------------------------------

def parse_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule line parsed into lo, hi, province and an ok flag."""
    return (parse_rules(read_table(spark, tables_dir, "ip_rules"))
            .select("rule_id", "lo", "hi", "province", "ok"))


def ip_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rule lines with a reason, written to a quarantine table."""
    rejected = rejected_rules(parse_rules(read_table(spark, tables_dir, "ip_rules")))
    path = work_dir(spark, "quarantine", "ip_rules", input_tag(tables_dir))
    return write_parquet(rejected, path)


def ip_rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersecting pairs of distinct usable rules, with the shared range."""
    return overlapping_rules(usable_rules(parse_rules(read_table(spark, tables_dir, "ip_rules"))))


def province_atoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules as disjoint intervals with their province or ambiguity: the table that all lookups read."""
    return resolved_rules(read_table(spark, tables_dir, "ip_rules"))
