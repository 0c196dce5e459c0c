"""Limits of the quality rules follow each group, however small. All texts are made up."""

from staylens.llm import quality_rules


def test_a_group_of_twenty_has_its_own_limits(spark):
    words = [f"word{k}" for k in range(40)]
    text = lambda signs: " ".join([*words, *(f"{'#' * 2}{k}" for k in range(signs))])
    # Tables full of signs are usual in one source and junk in the other.
    rows = [(k, text(20 + k % 5), "en", "tables") for k in range(20)] + [(100 + k, text(0), "en", "prose") for k in range(400)]
    rows += [(1000, text(22), "en", "prose"), (1001, text(22), "en", "tables")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert [k for k, stays in kept.items() if not stays] == [1000]
