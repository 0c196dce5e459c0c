"""The whole corpus pipeline on a small table with odd rows. All texts are made up."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice("bdfgklmnprst") + pick.choice("aeiou") + pick.choice("bdfgklmnprst") + str(pick.randrange(9)) for _ in range(n))


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = {k: prose(k) for k in range(60)}
    toxic = {100 + k: f"{prose(100 + k)} vilekill scumhate vilekill {prose(200 + k)}" for k in range(40)}
    words = prose(1).split()
    words[40] = "edited"
    item = prose(900, 40)
    repeated = prose(901, 60)
    odd = {
        300: clean[1], 301: " ".join(words),  # copies of document 1
        302: f"{prose(902)} {item} {prose(903)}",
        303: f"{repeated}\n{prose(904)}", 304: f"{prose(905)}\n{repeated}",
        305: None, 306: "", 307: "one",
    }
    rows = [(k, text, "en", None, len(text or "")) for k, text in {**clean, **toxic, **odd}.items()]
    rows += [rows[5], (None, prose(906), None, "s", 1), (None, prose(907), None, "s", 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in (*clean, *toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "???"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert left.columns == docs.columns
        left.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not set(toxic) & set(ids["toxicity"]) and set(clean) | set(odd) <= set(ids["toxicity"])
    # A line that an earlier document has goes; the rest of the later document stays.
    texts = {r.doc_id: r for r in kept["line_dedup"]}
    assert texts[303].text == odd[303] and texts[304].text == prose(905) and texts[304].n_chars == len(prose(905))
    assert {300, 301} & set(ids["near_duplicates"]) == set() and ids["near_duplicates"].count(None) == 2
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {302}
    assert set(clean) <= set(ids["packing"])
    sequences = {}
    for r in kept["packing"]:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in pieces) == max(at + n for at, n in pieces) <= 1024 for pieces in sequences.values())
    assert np.mean([sum(n for _, n in pieces) for pieces in sequences.values()]) > 700


def test_lines_edited_at_both_ends_go(spark):
    words = prose(1, 40).split()
    edited = ["new", *words[1:-1], "end"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited) + "\n" + prose(2))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert left == {1: " ".join(words), 2: prose(2)}
