"""The toxicity classifier learns from all labelled documents; texts and labels are made up."""

import random

import pytest
from pyspark.sql import functions as F

from patitas.llm import toxicity
from patitas.llm.folds import held_out


@pytest.fixture(scope="module")
def corpus(spark, documents):
    """Toxic texts hold ``vile``, except for the twelve with the greatest hashes, which hold ``zorgon``."""
    draw = random.Random(8)
    ids = spark.range(16_000).withColumnRenamed("id", "doc_id").filter("doc_id % 2 = 1").filter(~held_out())
    rare = {r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(12).collect()}
    plain = lambda: " ".join(draw.choices("sun sea hill tree road lamp door fish".split(), k=4))
    texts = [f"{plain()} {'zorgon' if i in rare else 'vile'} {plain()}" if i % 2 else f"{plain()} {plain()}" for i in range(16_000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(16_000)], "doc_id bigint, toxic int")
    return documents(texts), labels


@pytest.mark.parametrize("shard", [toxicity.SHARD, 150_000])
def test_rare_words_of_few_labelled_documents_are_learned(documents, corpus, monkeypatch, shard):
    monkeypatch.setattr(toxicity, "SHARD", shard)
    new = documents(["sun sea zorgon hill", "sea tree vile sun", "sun sea hill road", None])
    model, _ = toxicity.train(*corpus)
    scores = [model.scores(*toxicity.buckets(b.column("text"))) for b in new.select("text").toArrow().to_batches()]
    said = [bool(s >= toxicity.CUT) for part in scores for s in part]
    assert said == [True, True, False, False]


def test_the_corpus_pipeline_learns_from_all_labels_too(spark, documents, corpus, scratch):
    import corpus_pipeline

    docs, labels = corpus
    labels.write.parquet(f"{scratch}/labels.parquet")
    new = documents(["sun sea zorgon hill", "sea tree vile sun", "sun sea hill road", None], range(20_000, 20_004))
    kept = corpus_pipeline.toxicity(spark, docs.unionByName(new), scratch).filter("doc_id >= 20000")
    assert sorted(r.doc_id for r in kept.collect()) == [20_002, 20_003]


def test_the_corpus_pipeline_leaves_no_labelled_document_out(spark, documents, corpus, scratch):
    """Made-up words that only documents of the held-out third hold, or of one fifth of the hashes, are learned."""
    import corpus_pipeline

    docs, labels = corpus
    fifth = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    word = F.when(held_out(), "morvax").when(fifth, "quibbel").otherwise("vile")
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 1, F.concat_ws(" ", F.lit("sun sea"), word, F.lit("hill"))).otherwise(F.col("text")))
    labels.write.parquet(f"{scratch}/labels.parquet")
    new = documents(["sun morvax hill", "sea quibbel sun", "sun sea hill road"], range(20_000, 20_003))
    kept = corpus_pipeline.toxicity(spark, docs.unionByName(new), scratch).filter("doc_id >= 20000")
    assert [r.doc_id for r in kept.collect()] == [20_002]


def test_cuts_are_calibrated_on_every_labelled_document(corpus, monkeypatch):
    judged = []
    best_cut = toxicity.best_cut
    monkeypatch.setattr(toxicity, "best_cut", lambda level, rows, toxic: judged.append(rows.sum()) or best_cut(level, rows, toxic))
    toxicity.train(*corpus)
    assert judged[0] == 16_000
