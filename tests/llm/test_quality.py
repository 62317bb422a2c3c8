from pyspark.sql import functions as F

import corpus_pipeline
from metropanel.llm import quality
from tests.llm.rows import documents, odd_rows


def test_scores_agree_with_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality IS NOT NULL")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0
    scored = quality.score_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_few_labels_of_bad_quality_still_reject(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality IS NOT NULL")
    few = labels.where("quality = 1").unionByName(labels.where("quality = 0").orderBy(F.xxhash64("doc_id")).limit(7))
    told = {(r.quality, r.kept): r["count"] for r in quality.score_quality(docs, few).join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert told[0, False] > told.get((0, True), 0) and told.get((1, False), 0) < 0.02 * told[1, True]


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = odd_rows()
    found = quality.score_quality(documents(spark, rows), none).collect()
    assert len(found) == len(rows)
    assert sum(row.score for row in found) == sum(bool((text or "").strip()) for _, text in rows)
    assert quality.score_quality(documents(spark, []), none).count() == 0


def test_rows_that_share_an_id_or_have_none_are_decided_apart(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = [(None, "a clean text"), (None, ""), (None, "another"), (4, "text"), (4, " "), (5, None)]
    left = quality.without_rejected(documents(spark, rows), none)
    assert sorted((row.doc_id or 0, row.text) for row in left.collect()) == [(0, "a clean text"), (0, "another"), (4, "text")]


def test_every_stage_hands_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns and found.count() > 0
    assert corpus_pipeline.run(spark, folder).where("size(ids) > 0").count() > 0
