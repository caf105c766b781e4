"""Round trips through every sink, each into a fresh folder, including odd rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from quarry.sinks.files import save_catalog_table, write_by_key, write_json_lines, write_text_lines
from quarry.sinks.keyed_store import current_counts, read_counts, replace_counts, upsert_counts
from quarry.sources.files import read_parquet_view, read_text_lines


def test_text_lines_round_trip_keeps_spaces_tabs_and_empty_lines(spark, scratch):
    lines = ["  lead", "trail  ", "a\tb", "", "x\r", "Zoë ünïcode", "(word,3)",
             "two\nlines", "\n", "\x1bn", "\x1b\n\x1be", "back\\nslash"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = str(scratch / "text_rt")
    write_text_lines(df, "line", out)
    write_text_lines(df, "line", out)  # a rerun replaces the folder
    back = sorted(r.value for r in read_text_lines(spark, out).collect())
    assert back == sorted(lines)


def test_json_lines_keep_nulls_and_unicode(spark, scratch):
    df = spark.createDataFrame([("Ζέφυρα", 3), (None, 1)], "province string, cnt long")
    out = str(scratch / "json_rt")
    write_json_lines(df, out)
    objs = []
    for name in os.listdir(out):
        if name.endswith(".json"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                objs += [json.loads(line) for line in fh if line.strip()]
    assert sorted(objs, key=repr) == sorted([{"province": "Ζέφυρα", "cnt": 3},
                                             {"province": None, "cnt": 1}], key=repr)


def test_write_by_key_gives_one_folder_per_key(spark, scratch):
    df = spark.createDataFrame([("java", "ann", 3), ("java", "bob", 2), ("PHP", "cy", 1),
                                ("", "dee", 1), (None, "eve", 1), ("007", "flo", 1), ("-", "gus", 1)],
                               "subject string, teacher string, cnt long")
    out = str(scratch / "by_key")
    write_by_key(df, "subject", out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("subject_folder="))
    assert folders == [f"subject_folder={name}" for name in
                       ("-", "--", "007", "PHP", "__HIVE_DEFAULT_PARTITION__", "java")]
    back = spark.read.parquet(out).select(df.columns)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_catalog_table_replaced_on_rerun(spark):
    df = spark.createDataFrame([("a", "x", 1)], "subject string, teacher string, cnt long")
    save_catalog_table(df, "quarry_test_table")
    back = save_catalog_table(df.union(df.withColumn("cnt", F.lit(2).cast("long"))), "quarry_test_table")
    assert sorted(r.cnt for r in back.collect()) == [1, 2]


def test_keyed_store_needs_a_mounted_folder(spark):
    with pytest.raises(ValueError, match="mounted folder"):
        read_counts(spark, "hdfs://cluster/store", 4)


def test_keyed_store_upserts_replace_values(spark, scratch):
    folder = str(scratch / "store")
    first = spark.createDataFrame([("a", 1), ("b", 2), ("", 7)], "k string, v long")
    upsert_counts(first, "k", "v", folder, shards=4)
    upsert_counts(first, "k", "v", folder, shards=4)
    second = spark.createDataFrame([("a", 10)], "k string, v long")
    upsert_counts(second, "k", "v", folder, shards=4)
    back = sorted(tuple(r) for r in read_counts(spark, folder, 4, "k", "v").collect())
    assert back == [("", 7), ("a", 10), ("b", 2)]


def test_parquet_view_replaces_same_name(spark, scratch):
    path = str(scratch / "view_src")
    spark.createDataFrame([(1, None)], "a long, b string").write.mode("overwrite").parquet(path)
    read_parquet_view(spark, path, "quarry_view")
    df = read_parquet_view(spark, path, "quarry_view")
    assert [tuple(r) for r in df.collect()] == [(1, None)]


def test_a_replaced_store_has_the_new_content_only(spark, scratch):
    folder = str(scratch / "versions")
    with pytest.raises(FileNotFoundError):
        current_counts(spark, folder)
    contents = [[("a", 1), ("b", 2)], [("b", 3), ("c", 4)], [], [("d", 5)]]
    for shards, content in zip((4, 2, 3, 4), contents):
        replace_counts(spark.createDataFrame(content, "k string, v long"), "k", "v", folder, shards)
        assert sorted(map(tuple, current_counts(spark, folder, "k", "v").collect())) == content
    assert sorted(os.listdir(folder)) == ["a", "b", "current.json"]


def test_a_failed_run_leaves_the_store_as_it_was(spark, scratch):
    folder = str(scratch / "failing")
    replace_counts(spark.createDataFrame([("a", 1)], "k string, v long"), "k", "v", folder, 2)
    broken = spark.createDataFrame([("b", "2"), ("c", "x")], "k string, v string").withColumn("v", F.col("v").cast("long"))
    with pytest.raises(Exception):
        replace_counts(broken, "k", "v", folder, 2)
    assert [tuple(row) for row in current_counts(spark, folder, "k", "v").collect()] == [("a", 1)]


def test_a_large_key_is_written_by_several_tasks(spark, scratch):
    out = str(scratch / "large_key")
    df = spark.range(60_000).select(F.when(F.col("id") % 2 == 0, "big").otherwise((F.col("id") % 40).cast("string")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "300k")
    try:
        write_by_key(df.repartition(8), "k", out)
    finally:
        spark.conf.set(size, before)
    files = {name: len([f for f in os.listdir(f"{out}/{name}") if f.endswith(".parquet")]) for name in os.listdir(out) if name.startswith("k_")}
    assert files["k_folder=big"] > 2 and files["k_folder=1"] == 1
    assert spark.read.parquet(out).count() == 60_000
