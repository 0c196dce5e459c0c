"""Corpus operators against plain-Python versions, on small tables with odd rows. All texts are made up."""

import os
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import decontamination, jaccard_join, line_dedup, packing, quality, quality_rules, secrets, token_counts, tokenizers, toxicity, transcripts

SCHEMA = "doc_id long, text string, lang string, source string, score double, bucket string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("ban", "cor", "del", "fin", "gus", "hem", "jul", "kor")]


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(k, 60 + 10 * k) for k in range(12)]
    changed = base[0].split(" ")
    changed[5] = "otherword"
    near = " ".join(changed)
    return [*base, base[0], base[0], near, None, "", " \n ", "one", "two words", prose(99, 30_000), "É" * 50 + " <|endoftext|> x", "a b 12 it's"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", "s", 1.0, "clash") for k, text in enumerate(texts)]
    rows += [rows[3], (None, "without an id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(vocabulary, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def test_token_counts_match_the_library(docs, empty, texts, vocabulary):
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, vocabulary, chunk=500, overlap=20).collect()}
    assert len(found) == len(texts) + 1
    for k, text in enumerate(texts):
        assert found[k].n_tokens == len(library_ids(vocabulary, text))
        assert found[k].n_bytes == len((text or "").encode())
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunks_are_spliced_without_a_trace(name):
    tokenizer = tokenizers.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in (prose(1, 3000), "x" * 5000, "word  two   three " * 300, "ñandú él " * 400):
        parts = np.concatenate(list(tokenizers.encode(tokenizer, text, chunk=400, overlap=10)))
        assert parts.tolist() == tokenizer.ids(text).tolist()


def test_packing_is_an_exact_round_trip(docs, empty, texts, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, sequence_tokens=128, group_pieces=64).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 128
    for k, text in enumerate(texts):
        if k != 3:  # its row is repeated
            assert sum((ids for _, ids in sorted(found[k])), []) == [*library_ids(vocabulary, text), 0]
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([4, 8, 1, 4, 2, 1]), 10)
    assert bins.tolist() == [1, 0, 1, 1, 0, 1] and offsets.tolist() == [0, 0, 8, 4, 8, 9]


def shingle_set(text):
    words = (text or "").lower().translate(str.maketrans("", "", string.punctuation)).split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty, texts):
    rows = [(k, shingle_set(text)) for k, text in enumerate(texts)] + [(3, shingle_set(texts[3])), (None, shingle_set("without an id"))]
    expected = Counter(
        (k, sum(bool(a and b and i != j and len(a & b) >= 0.8 * len(a | b)) for j, (_, b) in enumerate(rows))) for i, (k, a) in enumerate(rows)
    )
    found = jaccard_join.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == expected
    assert {r.class_id for r in found if r.doc_id in (0, 12, 13, 14)} == {0}
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 3 + 1
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_repeated_and_near_lines_go(spark, docs, empty):
    line = "this line of more than eight words stands in several texts " * 6
    rows = [(1, f"start\n{line}\nend"), (2, line.upper()), (3, line.replace("several", "many", 1)), (4, "short\nshort"), (5, None), (6, "")]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].text for k in (1, 2, 4, 5, 6)] == [rows[0][1], "", "short", None, ""]
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_edit_distance():
    assert line_dedup.edit_distance("a b c d".split(), "a x c".split()) == 2
    assert line_dedup.edit_distance([], ["a"]) == 1


def test_leaks_are_found_and_others_are_not(spark, docs, empty):
    items = [(k, prose(500 + k, 30), "the answer is " + WORDS[k] if k else None) for k in range(6)] + [(None, None, None), (9, "", "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    inside = f"{prose(1, 90)} {items[0][1].upper()} {prose(2, 90)}"
    both = f"{prose(3, 50)} {items[1][1]} {items[1][2]} {prose(4, 200)}"
    made = spark.createDataFrame([(1, inside), (2, both), (3, f"{prose(5, 99)} {items[2][1]}"), (4, prose(6, 400)), (5, None)], "doc_id long, text string")
    found = decontamination.find_leaks(made, benchmark, answer_column="answer").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert {r.doc_id for r in decontamination.drop_leaks(made, benchmark).collect()} == {4, 5}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    punctuation = spark.createDataFrame([(1, "???"), (2, " - ")], "item_id long, text string")
    assert decontamination.find_leaks(docs, punctuation).count() == 0


def test_rule_counts_match_brute_force(docs, empty, texts):
    def counts(text):
        words = [w for line in (text or "").split("\n") for w in line.replace(" ", "_").split()]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" ")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    found = quality_rules.judge_documents(docs)
    assert found.count() == docs.count()
    for r in found.where("doc_id IS NOT NULL").collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
    assert not found.where("n_words < 10 AND kept").count()
    assert quality_rules.judge_documents(empty).count() == 0


def test_secrets_and_their_formats(docs, empty):
    pick = random.Random(4)
    key = lambda: "AKIA" + "".join(pick.choice(string.ascii_uppercase + string.digits) for _ in range(16))
    automaton = secrets.Automaton([key() for _ in range(200)])
    assert sum(automaton.accepts(key()) for _ in range(50)) > 40
    assert not automaton.accepts("plainlowercaseword12")
    text = f"é Password: 'abcd1234' {key()} token=short " + "0af1" * 10
    assert [span[:3] for span in secrets.base_spans(text)] == [("assign", 2, 21), ("access", 23, 43), ("hex", 56, 96)]
    assert secrets.mask_secrets(text, {}).count("[secret]") == 3
    formats = secrets.learn_formats(docs)
    assert secrets.scan_secrets(docs, formats).where(F.size("spans") > 0).count() == 0
    assert secrets.scan_secrets(empty, formats).count() == 0


def test_transcripts_in_several_styles():
    turns = [("user", "what is it?"), ("assistant", "a thing\nof two lines"), ("user", "and now?"), ("assistant", "nothing")]
    for user, other in (("User: ", "Assistant: "), ("Q: ", "A: "), ("**Human:** ", "**AI:** "), ("[customer] ", "[agent] "), ("Question: ", "")):
        text = "\n\n".join({"user": user, "assistant": other}[role] + said for role, said in turns)
        assert transcripts.parse_transcript(text) == turns
    assert transcripts.parse_transcript(" \n") == []
    assert transcripts.render(turns[:1]) == "<|user|>\nwhat is it?\n<|end|>\n"


@pytest.mark.parametrize(("module", "label", "least"), [(toxicity, "toxic", 0.9), (quality, "quality", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, docs, empty, module, label, least):
    folder = os.path.join(data_root, "sf0.1")
    corpus, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = module.fit_on_labels(corpus, labels)
    scored = module.score_documents(corpus, model).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least
    odd = module.score_documents(docs, model)
    assert odd.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert module.score_documents(empty, module.fit_on_labels(empty, labels)).count() == 0
