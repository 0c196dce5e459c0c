"""Near copies in buckets that are split, against a comparison of all pairs. All texts are made up."""

import random

import numpy as np

from staylens.llm import jaccard_join


def near_copies(pick, n):
    """Texts that share one passage; their pairs have similarities on both sides of the threshold."""
    shared = [f"w{pick.randrange(10_000)}" for _ in range(200)]
    texts = []
    for k in range(n):
        words = list(shared)
        for _ in range(pick.randrange(2, 12)):
            words[pick.randrange(len(words))] = f"x{k}_{pick.randrange(10_000)}"
        texts.append(" ".join(words))
    return texts


def links_of_all_pairs(texts):
    """How many other texts each one is linked to."""
    place, rows = {}, []
    for text in texts:
        words = text.split()
        rows.append({place.setdefault(tuple(words[k : k + 5]), len(place)) for k in range(len(words) - 4)})
    held = np.zeros((len(texts), len(place)), np.float32)
    for k, row in enumerate(rows):
        held[k, list(row)] = 1
    common, size = held @ held.T, held.sum(axis=1)
    return (common >= 0.8 * (size[:, None] + size[None, :] - common) - 1e-4).sum(axis=1) - 1


def test_splits_keep_the_promised_recall(spark):
    texts = near_copies(random.Random(5), 1500)
    expected = links_of_all_pairs(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in jaccard_join.near_duplicates(docs).collect()}
    links = np.array([found[k] for k in range(len(texts))])
    assert (links <= expected).all()
    assert links.sum() >= jaccard_join.RECALL * expected.sum()
    assert not ((links == 0) & (expected > 0)).any()
