"""The pipeline and its stages on rows with repeated ids, nulls and columns named like helpers; texts are made up."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import exact_dedup, languages, toxicity
from quarry.llm.common import BLOCK, PIECE_BYTES, few_tasks, gathered, matrix_blocks, stored

EXTRA = ["_size", "_name", "_order", "_times", "_start", "_file", "_row", "row", "file", "start", "position", "shard"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in EXTRA)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, scratch) -> str:
    """Two rows share id 1 and one of them holds the benchmark item; row 2 comes twice."""
    item = prose(500, 40)
    texts = [(1, prose(1, 80) + " " + item), (1, prose(2, 90)), (2, prose(3, 70)), (2, prose(3, 70)), (3, None), (4, ""), (None, prose(4, 60)),
             *((i, prose(i, 50 + i)) for i in range(10, 40))]
    rows = [(i, text, "en", f"s{n % 3}" if n % 4 else None, len(text or ""), *[n] * len(EXTRA)) for n, (i, text) in enumerate(texts)]
    folder = str(scratch / "pipeline")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_only_the_row_that_holds_an_item_goes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = corpus_pipeline.remove_benchmark(spark, docs, tables)
    assert left.columns == docs.columns and left.count() == docs.count() - 1
    assert [row.text for row in left.where("doc_id = 1").collect()] == [prose(2, 90)]


def test_pipeline_keeps_all_columns_and_loses_no_clean_row(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = corpus_pipeline.run(spark, tables)
    assert got.columns == [*docs.columns, "position_", "shard_"]
    rows = got.collect()
    assert sorted(row.position_ for row in rows) == list(range(len(rows)))
    assert all(row._name == row.position == row.shard for row in rows)
    before = stored(corpus_pipeline.remove_benchmark(spark, corpus_pipeline.remove_near_duplicates(spark, docs, tables), tables))
    assert {row._name for row in rows} <= {row._name for row in before.collect()}
    assert before.count() == docs.count() - 3  # the contaminated row, a repeated one, and one of two without words


def test_stages_end_on_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 1000")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables))
    assert docs.count() == 0


def test_files_are_ordered_by_number():
    names = ["part-100000-x.parquet", "part-99999-x.parquet", "part-00002-x.parquet"]
    assert sorted(names, key=corpus_pipeline.file_number) == names[::-1]


def test_toxicity_depends_on_the_text_alone():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel()
    model.words[:toxicity.BUCKETS] = rng.normal(size=(toxicity.BUCKETS, toxicity.SIZE))
    texts = [prose(i, i % 7).encode() for i in range(60)] + [prose(99, 3000).encode()]
    alone = np.array([model.scores([text])[0] for text in texts])
    assert np.allclose(alone, model.scores(texts), atol=1e-5)
    assert np.allclose(alone[::-1], model.scores(texts[::-1]), atol=1e-5)


def test_long_texts_teach_toxicity_as_well(spark):
    """All texts with the made-up bad word are very long."""
    texts = [(i, prose(i, 5500 if i % 2 else 60) + (" zzbad" if i % 2 else ""), i % 2) for i in range(80)]
    model = toxicity.fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string, toxic int"), languages.LanguageModel.fit([]))
    bad, good = model.scores([b"abc zzbad def", b"abc def"])
    assert bad > good and min(len(text) for _, text, toxic in texts if toxic) > 20_000


def test_long_texts_come_to_python_a_few_megabytes_at_a_time(spark):
    docs = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("abcd "), 20_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [row.size for row in few_tasks(docs).mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) <= PIECE_BYTES


def test_a_matrix_is_gathered_by_few_jobs_however_many_shuffle_partitions_there_are(spark):
    def fill(batches):
        for _ in batches:
            yield from matrix_blocks(np.arange(40 * BLOCK * 2).reshape(-1, 2))

    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    known = len(jobs())
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        total = gathered(spark.range(0, 3, 1, 3).mapInArrow(fill, "block int, data binary"), np.int64, 40 * BLOCK, 2)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert (total == 3 * np.arange(40 * BLOCK * 2).reshape(-1, 2)).all()
    assert len(jobs()) - known <= 10


def test_texts_are_shuffled_once_to_learn_toxicity(spark, tables, monkeypatch):
    plans = []
    monkeypatch.setattr(toxicity, "stored", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or stored(rows))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many labels
    try:
        toxicity.learned_toxicity(spark, tables)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans[0].count("Exchange hashpartitioning") == 2, plans[0]  # one for texts, one for labels


def test_toxic_documents_are_found_and_others_left_alone(spark, sf001):
    tables = str(Path(sf001).parent / "sf0.1")  # smaller tables hold back too few toxic texts to measure
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    found, toxic, both = scored.agg(F.sum("predicted"), F.sum("toxic"), F.sum(F.col("predicted") * F.col("toxic"))).first()
    assert both >= 0.85 * toxic and both >= 0.85 * found and toxic > 50


def test_numbers_and_fractions_are_no_letters():
    assert [languages.has_letter(text) for text in ("½ ²", "Ⅷ 12 _", "x²", "ß", "中", "")] == [False, False, True, True, True, False]


def test_a_large_group_of_copies_is_looked_up_without_gathering_it(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_dedup.exact_duplicates(docs, F.col("text"))
    assert got.where("group_size = 2000 AND keep_id = 1").count() == 2000 and got.where("kept").count() == 1001
