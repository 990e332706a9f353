"""Repeated passages, fill-in-the-middle examples and clusters against plain-Python readings of their rules.

The rows are made up for the tests: NULL ids and texts, empty, blank and very long texts,
repeated rows and ids, ties, and columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from heatledger.llm import centroids, fill_in_middle, repeated_passages

DRAW = random.Random(5)
WORDS = [f"w{k}" for k in range(300)] + ["é", " ", "\U0001f600", "."]
PROSE = [DRAW.choices(WORDS, k=160) for _ in range(5)]


def prose(*parts):
    return " ".join(w for words in parts for w in words)


def edited(words, every):
    return [f"{w}x" if k % every == 0 else w for k, w in enumerate(words)]


TEXTS = [
    (9, prose(PROSE[0], PROSE[1])), (3, prose(PROSE[1][20:90], PROSE[2])), (4, prose(PROSE[0])), (4, prose(PROSE[2][:70])),
    (5, prose(PROSE[3], PROSE[3])), (6, "\t".join(PROSE[0][:49])), (7, "\n".join(PROSE[0][:50])), (8, None), (10, ""), (11, " \n"),
    (12, "la " * 300), (13, "la " * 120), (None, prose(PROSE[0])), (14, prose(edited(PROSE[2], 55), PROSE[4][:60])),
    (15, prose(edited(PROSE[2], 57), PROSE[4])), (16, prose(DRAW.choices(WORDS, k=30_000), PROSE[4])), (-2, prose(PROSE[4][5:70])),
    *((k, prose(PROSE[4][k % 40:], PROSE[3][:k % 90])) for k in range(20, 60)),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, n_words int, _shard string")


def unrepeated(rows, window):
    """What is left of every text, by comparing all windows with all others."""
    split = [(key, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in rows]
    first = {}
    for key, words in split:
        for k in range(len(words) - window + 1 if key is not None else 0):
            seen = tuple(words[k:k + window])
            first[seen] = min(key, first.get(seen, key))
    for key, words in split:
        gone = {k + at for k in range(len(words) - window + 1 if key is not None else 0)
                if first[tuple(words[k:k + window])] < key for at in range(window)}
        yield key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("shard_words", [100, 1_000_000])
def test_passages_of_earlier_documents_go(documents, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in repeated_passages.without_repeats(documents).collect()]
    assert sorted(found, key=str) == sorted(unrepeated(TEXTS, 50), key=str)
    assert sum(removed for _, _, removed, _ in found) > 1000


def test_no_documents_have_no_passages(documents):
    assert repeated_passages.without_repeats(documents.limit(0)).count() == 0
    alone = repeated_passages.without_repeats(documents.filter("doc_id = 5")).first()
    assert alone.n_removed == 0 and alone["_shard"] == "x"


def test_runs_and_least_equal_plain_loops():
    values = np.array([5, 3, 9, 1, 7, 7, 2, 8, 4, 6, 3], np.uint64)
    for length in range(1, 13):
        parts = [values[k:k + length] for k in range(len(values) - length + 1)]
        assert repeated_passages.least(values, length).tolist() == [min(p) for p in parts]
    twice = np.tile(values, 2)
    for length in range(1, 12):
        hashes = repeated_passages.runs(twice, length).tolist()
        assert hashes[0] == hashes[11] and len(set(hashes)) == len({tuple(twice[k:k + length]) for k in range(len(hashes))})


LINES = ["", "\n", "a", "a\n", "a\nb", "\n\né\n", "one\r\ntwo three\n\U0001f600", "x" * 9000 + "\n" + "é" * 5000, "a\n" * 9000]


def test_line_index_finds_every_line():
    for text in LINES:
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 4096):
            index = fill_in_middle.LineIndex(text.encode(), block)
            assert index.lines == len(units)
            for k in {0, 1, 2, len(units) // 2, len(units) - 1, len(units)}:
                before = "".join(units[:max(k, 0)])
                assert index.after(k) == (len(before.encode()), len(before))


def test_examples_follow_the_ids_and_restore(spark):
    rows = [(k, t, "kept") for k, t in enumerate(LINES * 3)] + [(99, None, "kept"), (None, "a\nb\n", "kept"), (98, "a<M>\nb", "kept")]
    df = spark.createDataFrame(rows, "doc_id int, text string, form string")
    made = fill_in_middle.transformed(df).withColumn("restored", fill_in_middle.restored()).collect()
    texts = {k: t or "" for k, t, _ in rows}
    assert len(made) == len(rows) and all(r.restored == texts[r.doc_id] for r in made)
    for r in made:
        text, units = texts[r.doc_id], re.findall(r"[^\n]*\n|[^\n]+", texts[r.doc_id])
        if not text or "<M>" in text:
            assert (r.form, r.example, r.prefix_chars) == ("plain", text, None)
            continue
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
        parts = [f"<P>{prefix}", f"<S>{suffix}"]
        assert r.form == ("spm" if draws[3] % 100 < 50 else "psm")
        assert r.example == "".join(parts[::-1] if r.form == "spm" else parts) + f"<M>{middle}"
        assert (r.n, r.prefix_chars, r.middle_chars) == (len(units), len(prefix), len(middle))
    assert {r.form for r in fill_in_middle.transformed(df, percent=0).collect()} == {"plain"}
    assert fill_in_middle.transformed(df.limit(0)).count() == 0


def plain_clusters(rows, count, rounds):
    """Lloyd's rounds over all distances; ``rows`` are ids and integer vectors."""
    digest = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    x, c = np.array([v for _, v in rows]), np.array([v for _, v in sorted(rows, key=digest)[:count]])
    for turn in range(rounds + 1):
        distance = ((x[:, None] - c) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < rounds:
            c = np.array([x[cluster == k].sum(axis=0) // max((cluster == k).sum(), 1) if (cluster == k).any() else c[k]
                          for k in range(len(c))])
    least = distance.min(axis=1)
    return [(key, k, d, least[cluster == k].sum(), least.sum()) for (key, _), k, d in zip(rows, cluster, least)]


@pytest.mark.parametrize("count, rows", [(5, 400), (16, 9), (3, 1)])
def test_clusters_equal_all_distances(spark, count, rows):
    draw = np.random.default_rng(rows)
    whole = [(k, v) for k, v in enumerate(draw.integers(-3, 4, (rows, 4)).tolist())]  # many ties and equal vectors
    whole += [(None, [1, 1, 1, 1]), (0, whole[0][1]), (rows, [8_000_000, -8_000_000, 0, 0])]
    odd = [(500, None), (501, [1.0] * 3), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("-inf")] * 4), (505, [1e300] * 4)]
    df = spark.createDataFrame([(k, [c / 2 + 0.25 for c in v], "x") for k, v in whole] + [(*o, "x") for o in odd],
                               "vec_id long, embedding array<double>, cluster string")
    found = centroids.clustered(df, dims=4, scale=2, count=count).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == sorted([tuple(map(lambda v: v if v is None else int(v), w)) for w in plain_clusters(whole, count, 3)], key=str)
    assert centroids.clustered(df.filter("vec_id = 500"), dims=4).count() == 0
