"""The pipeline's stages on a folder of tables."""

from collections import Counter

import corpus_pipeline
from segmentary.llm.common import read


def test_stages_keep_columns_and_shard_everything(spark, odd):
    docs = read(spark, odd, "documents")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and 0.8 * kept < docs.count() < kept
        kept = docs.count()
    mixed = corpus_pipeline.stored(corpus_pipeline.mix_sources(spark, docs, odd), "stage")
    assert mixed.columns == columns
    shards = corpus_pipeline.assign_shards(spark, mixed, odd)
    assert shards.count() == mixed.count() and set(columns) < set(shards.columns)


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, odd):
    item = read(spark, odd, "benchmark").where("length(text) > 100").first().text
    copied, other = "the same few words in every copy of this text", "something else that nobody has written before"
    docs = spark.createDataFrame([(None, copied), (3, copied), (3, copied), (5, copied), (None, other), (7, item), (7, other + " now"), (None, item)],
                                 "doc_id long, text string")
    docs = corpus_pipeline.stored(docs, "made-up")
    left = corpus_pipeline.drop_near_duplicates(spark, docs.where(docs.text == copied), odd)
    assert [tuple(r) for r in left.collect()] == [(3, copied)]
    left = corpus_pipeline.drop_contaminated(spark, docs.where(docs.text != copied), odd)
    assert {tuple(r) for r in left.collect()} == {(None, other), (7, other + " now")}


def test_no_documents_give_no_shards(spark, odd):
    docs = corpus_pipeline.stored(read(spark, odd, "documents").limit(0), "none")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "none")
    assert docs.count() == 0 and "shard" in docs.columns


def test_toxic_rows_go_by_place(spark, odd):
    """Made-up rows: known toxic texts of the tables, once more under missing and repeated ids."""
    labels = read(spark, odd, "labels").where("toxic = 1").select("doc_id")
    docs = read(spark, odd, "documents")
    toxic = docs.join(labels, "doc_id").where("text rlike '(?i)idiot|stupid|moron'").select(docs.columns)
    assert toxic.count() > 3
    renamed = toxic.selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:]).union(toxic)
    stored = corpus_pipeline.stored(docs.union(renamed), "made-up")
    left = corpus_pipeline.drop_toxic(spark, stored, odd)
    before, after = (Counter(r.text for r in x.select("text").collect()) for x in (stored, left))
    dropped = {text for text in before if text not in after}
    assert all(after[text] == before[text] for text in after)
    assert sum(r.text in dropped for r in toxic.collect()) > 0.6 * toxic.count() and left.count() > 0.8 * docs.count()
