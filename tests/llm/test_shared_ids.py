"""Documents without an id, or with the same one, are separate documents. All texts are made up."""

from staylens.llm import decontamination, jaccard_join


def passage(name):
    return " ".join(f"{name}{k}" for k in range(40))


def test_documents_that_share_an_id_stay(spark):
    rows = [(None, passage("a")), (None, passage("b")), (7, passage("c")), (7, passage("d")), (8, passage("d")), (None, passage("c"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in jaccard_join.keep_one_of_each(docs).collect())
    assert kept == [(passage("a"), None), (passage("b"), None), (passage("c"), 7), (passage("d"), 7)]
    benchmark = spark.createDataFrame([(1, passage("a")), (2, passage("c"))], "item_id long, text string")
    clean = sorted((r.text, r.doc_id) for r in decontamination.drop_leaks(docs, benchmark).collect())
    assert clean == [(passage("b"), None), (passage("d"), 7), (passage("d"), 8)]
