"""Repeated lines against a comparison of all pairs. All texts are made up."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from staylens.llm import line_dedup


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def variants(pick, n):
    """Lines of 60 words, each an edited copy of an earlier one or a new one."""
    lines = []
    for _ in range(n):
        words = pick.choice(lines).split() if lines and pick.random() < 0.85 else [f"w{pick.randrange(400)}" for _ in range(60)]
        for _ in range(pick.randrange(1, 5)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10_000)}"
        if pick.random() < 0.1:
            # The same words in another order: equal counts, but no similar line.
            pick.shuffle(words)
        lines.append(" ".join(words))
    return lines


def test_edit_distance_equals_the_plain_table():
    pick = random.Random(3)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randrange(9))] for _ in range(2))
        assert line_dedup.edit_distance(a, b) == plain_distance(a, b)


def test_edit_distances_of_many_pairs_equal_the_plain_table():
    pick = random.Random(5)
    lines = [[pick.randrange(6) for _ in range(pick.choice([0, 1, 5, 20, 63, 64, 65, 90]))] for _ in range(60)]
    bounds = np.cumsum([0, *map(len, lines)])
    a, b = np.array([(pick.randrange(60), pick.randrange(60)) for _ in range(400)]).T
    found = line_dedup.edit_distances(np.concatenate(lines).astype(int), bounds, a, b)
    assert found.tolist() == [plain_distance(lines[x], lines[y]) for x, y in zip(a, b, strict=True)]


def similar_pairs(lines):
    return [(a, b) for a, b in combinations(range(len(lines)), 2) if plain_distance(lines[a].split(), lines[b].split()) <= 6]


def groups(n, pairs):
    root = list(range(n))
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root


def removed(spark, lines):
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(docs).collect()}


def test_every_line_with_a_near_one_in_its_blocks_is_found(spark):
    lines = variants(random.Random(8), 300)
    root = groups(len(lines), similar_pairs(lines))
    assert len(set(root)) < len(lines)
    assert removed(spark, lines) == {k: int(root[k] != k) for k in range(len(lines))}


def test_similar_lines_are_found_wherever_the_edits_are(spark):
    """Made-up lines whose first and last words and several between them differ; the second one of each pair is similar."""
    lines = []
    for k, n in enumerate((20, 30, 50, 100, 300)):
        words = [f"w{k}x{i}" for i in range(n)]
        edited = ["a", *words[1:-1], "b"]
        edited[n // 2 : n // 2 + n // 10 - 2] = ["c"] * (n // 10 - 2)
        lines += [" ".join(words), " ".join(edited), " ".join([*edited[: n // 4], "d", *edited[n // 4 + 1 :]])]
    lines += ["ÇA И " + " ".join(f"v{i}" for i in range(8)), "ça и " + " ".join(f"v{i}" for i in range(7)) + " z"]
    found = removed(spark, lines)
    # The third line is similar to the second one, which links it to the first.
    assert found == {k: int(k % 3 > 0) for k in range(15)} | {15: 0, 16: 1}


def test_lines_that_others_connect_are_compared_no_more():
    """Made-up copies of one line, each with another word replaced: a few thousand comparisons connect them, not all pairs."""
    copies = [" ".join([*(f"w{i}" for i in range(k % 60)), f"x{k}", *(f"w{i}" for i in range(k % 60 + 1, 60))]) for k in range(1500)]
    far = " ".join(f"y{i}" for i in range(60))
    _, _, line, size, low, high, _ = line_dedup.hash_lines(pa.array([*copies, far]))
    rows = np.stack([np.zeros(len(line), np.int64), size, low, high, line])
    group, n_compared = np.arange(len(line)), 0
    for a, b in line_dedup._near_pairs(rows, group, 0.9):
        n_compared += len(a)
        for x, y in zip(a, b, strict=True):
            group[group == group[x]] = group[y]
    assert len(set(group[:-1])) == 1 and group[-1] != group[0]
    assert n_compared < 10_000


def test_signs_do_not_make_lines_differ(spark):
    words = [f"w{k}" for k in range(20)]
    assert removed(spark, [" ".join(words), ", ".join([*words[:19], "x"]) + "!"]) == {0: 0, 1: 1}


def test_nine_of_ten_similar_pairs_are_found(spark):
    """Pairs of lines of 10 to 80 words, one in ten words edited at most, wherever the edits are."""
    pick = random.Random(2)
    lines = []
    for _ in range(400):
        words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(pick.randrange(10, 80))]
        edited = list(words)
        for _ in range(pick.randint(1, len(words) // 10)):
            at = pick.randrange(len(edited))
            edited[at : at + pick.randint(0, 1)] = [f"x{pick.randrange(999)}"] * pick.randint(0, 1)
        lines += [" ".join(words), " ".join(edited)]
    found = removed(spark, lines)
    similar = [k for k in range(0, len(lines), 2) if lines[k] != lines[k + 1] and plain_distance(lines[k].split(), lines[k + 1].split()) <= 0.1 * max(len(lines[k].split()), len(lines[k + 1].split()))]
    assert len(similar) > 250 and all(found[k + 1] for k in similar)
    assert sum(found[k] for k in range(0, len(lines), 2)) == 0


def test_equal_lines_of_any_length_go(spark):
    pick = random.Random(4)
    long = "a line of more than eight words that stands in many of these texts"
    lines = ["All rights reserved", "  All rights reserved\t", "Read more", "1.5", "15", "---", "***", "é", "", "  ", long]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randrange(9))) for _ in range(60)]
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        left = []
        for line in text.split("\n"):
            if not line.strip() or line.strip() not in seen:
                left.append(line)
            seen.add(line.strip())
        expected[k] = "\n".join(left)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected
