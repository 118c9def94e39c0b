"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm.common import stage_table
from cadence.llm.language import held_out, keep_english, keep_languages
from cadence.llm.simhash import keep_one_of_each_group


def test_stages_keep_columns_and_act(spark, docs, folder):
    (_, first), *others, (_, last) = corpus_pipeline.STAGES
    english = stage_table(first(spark, docs, folder), "test-stage")
    assert english.columns == docs.columns
    # German texts go, and so do those without a letter.
    assert {1, 2, 8, 12} <= {r.doc_id for r in english.collect()} <= {None, 1, 2, 8, 9, 10, 11, 12}
    kept, ids = docs.where("doc_id IS NULL OR doc_id NOT IN (4, 5, 6, 7)"), []
    for name, stage in others:
        kept = stage_table(stage(spark, kept, folder), "test-stage")
        assert kept.columns == docs.columns, name
        ids.append(sorted((r.doc_id for r in kept.collect()), key=str))
    assert len(ids[0]) == docs.count() - 4
    # Documents 1 and 2 are copies, and so are both rows of 11.
    assert 1 in ids[1] and 2 not in ids[1] and ids[1].count(11) == 1
    assert {r.doc_id for r in last(spark, kept, folder).collect()} == set(ids[1])


def test_columns_named_like_helpers_survive(spark, docs, folder):
    named = docs.withColumns({"_row": F.lit("mine"), "_id": F.lit("mine"), "row": F.lit("mine")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, named, folder)
        assert kept.columns == named.columns, name
        assert {tuple(r) for r in kept.select("_row", "_id", "row").collect()} == {("mine",) * 3}, name


def test_the_whole_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    # Made-up texts, far from each other.
    texts = ["a song about rivers and the sea", "seven recipes for bread with rye flour", "how to mend an old bicycle chain"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[0]), (5, texts[2]), (3, texts[2]), (5, "quite another text under the same id")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, texts[0]), (None, texts[1]), (3, texts[2]), rows[-1]], key=str)


def test_only_chosen_languages_stay(spark, data_root):
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text rlike '[a-z]'")
    kept = keep_languages(labelled, ["fr", "es"])
    assert kept.columns == labelled.columns
    unseen = held_out(F.col("doc_id"))  # the model never saw the labels of these
    expected, found = ({r.doc_id for r in df.where(unseen).collect()} for df in (labelled.where("lang in ('fr', 'es')"), kept))
    assert len(expected) > 30 and len(expected ^ found) <= 0.02 * labelled.where(unseen).count()


def test_texts_stay_where_no_language_is_labelled(spark, docs):
    kept = keep_english(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (4, 5, 6, 7)")
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in expected.collect())
