"""Large groups of near copies, compared pair by pair in plain Python.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from heatledger.llm import near_duplicates


def edited(draw, words, share):
    return [draw.choice("xyz") + str(draw.randrange(1000)) if draw.random() < share else w for w in words]


def groups(texts, size, percent):
    """The smallest id that links lead to, from all pairs of texts."""
    sets = {}
    for key, text in texts:
        words = text.lower().split()
        sets[key] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for one in sets:
        for two in sets:
            common = len(sets[one] & sets[two])
            if one < two and 100 * common >= percent * (len(sets[one]) + len(sets[two]) - common) and common:
                low, high = sorted((find(one), find(two)))
                root[high] = low
    return {key: find(key) for key in sets}


@pytest.mark.parametrize("share", [0.012, 0.018, 0.03])
def test_groups_equal_all_pairs(spark, share):
    draw = random.Random(share)
    base, chain = [f"w{draw.randrange(500)}" for _ in range(120)], [f"c{k}" for k in range(120)]
    texts = [(k, edited(draw, base, share)) for k in range(350)]  # near the threshold: some link directly, some through others
    for k in range(40):  # each links to the next one only
        chain = [f"n{k}-{w}" if 3 * k % 120 <= at < 3 * k % 120 + 3 else w for at, w in enumerate(chain)]
        texts.append((1000 - k, chain))
    texts = [(key, " ".join(words)) for key, words in texts] + [(2000, ""), (2001, "a b"), (2002, "A b"), (2003, texts[5][1][0])]
    expected = groups(texts, 4, 80)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.classified(df, size=4).collect()}
    assert found == expected and len(set(expected.values())) > 3
