"""Allow or block URLs, by host rules first and by the words in the name otherwise.

Rules name a host and the start of a path.  Where none fits, the host's names are
split into words by a unigram Viterbi search (``cheappills`` -> ``cheap pills``), and
a multinomial naive Bayes model scores those words and the words of the path.  Word
frequencies come from the pages themselves; the model learns from a few labelled names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.shared import saved, with_lookup

#: Host, start of the path, verdict.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]

#: Names to learn from, as words.
LABELLED_NAMES = {
    "block": ["online casino win", "casino bonus slots", "poker jackpot", "betting odds tips",
              "discount pharmacy meds", "diet pills offer", "adult video", "adult dating cams",
              "xxx movies", "link farm", "seo backlinks", "ad tracker click",
              "popup ads network", "payday loans fast", "replica watches cheap", "crack keygen warez",
              "free download crack", "get rich quick", "miracle cure", "lottery prize winner"],
    "allow": ["city news", "daily news today", "weather report", "science journal", "health library",
              "open source project", "free software docs", "university research", "school library",
              "public radio", "local history museum", "travel guide", "cooking recipes", "garden blog",
              "book reviews", "film reviews", "football club results", "music magazine", "help forum",
              "developer docs", "online encyclopedia", "video lectures", "city council", "mobile phone reviews"],
}

LONGEST_WORD = 20


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_column(rules: list[tuple[str, str, str]], result: Column | None = None) -> Column:
    """The longest rule that fits ``host`` and ``path`` as ``host/path``, else NULL."""
    fits = F.lit(None).cast("string")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        on_host = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits = F.when(on_host & F.col("path").startswith(start),
                      F.lit(verdict if result is not None else name + start)).otherwise(fits)
    return fits


def token_weights(labelled: dict[str, list[str]] = LABELLED_NAMES) -> dict[str, float]:
    """Log odds of every learnt word for ``block``, with add-one smoothing."""
    counts = {kind: Counter(" ".join(names).split()) for kind, names in labelled.items()}
    words = sorted({w for c in counts.values() for w in c})
    chance = {k: {w: (c[w] + 1) / (c.total() + len(words)) for w in words} for k, c in counts.items()}
    return {w: math.log(chance["block"][w] / chance["allow"][w]) for w in words}


def word_counts(df: DataFrame, text: str) -> DataFrame:
    """How often each word of a-z occurs in all of ``text``: ``word, count``."""
    words = F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z]+")).alias("word")
    return df.select(words).filter(F.length("word").between(1, LONGEST_WORD)).groupBy("word").count()


def split_name(name: str, counts: dict[str, int], total: float) -> list[str]:
    """The most probable split of ``name``; unknown words cost ten times more per letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + math.log(max(counts.get(name[start:end], 0) / total,
                                                       10.0 ** -(end - start) / total)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def name_words(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Split every distinct ``name`` into ``words``.

    Only the word counts that a name can use are brought to it: the parts of each
    name are joined with the counts, so the vocabulary is never held whole.
    """
    total = float(counts.agg(F.sum("count")).first()[0] or 0) + 1
    learnt = dict.fromkeys(token_weights(), max(1, int(total / 100_000)))
    parts = names.select("name", F.explode(F.expr(f"""
        array_distinct(flatten(transform(sequence(1, length(name)), s -> transform(
            sequence(1, least({LONGEST_WORD}, length(name) - s + 1)), n -> substring(name, s, n)))))""")).alias("word"))
    known = (parts.join(counts, "word").groupBy("name")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias("known")))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_name(n, learnt | {w: c + learnt.get(w, 0) for w, c in dict(k or {}).items()}, total)
                     for n, k in zip(batch["name"], batch["known"])]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return names.join(known, "name", "left").mapInPandas(split, "name string, words array<string>")


def judged(df: DataFrame, counts: DataFrame, url: str = "url",
           rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    NULL URLs and those without ``://`` have an empty host and path; they match no
    rule and, having no words, are allowed.  ``score`` is the log odds for ``block``.
    Columns of ``df`` with these names are replaced.
    """
    weights = token_weights()
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    score = lambda words: F.aggregate(words, F.lit(0.0), lambda s, w: s + F.coalesce(
        F.try_element_at(weight, w), F.lit(0.0)))
    rows = df.drop("rule", "score", "verdict", "_host_score").withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    hosts = saved(rows.select("host").distinct(), "hosts")
    named = hosts.select("host", F.explode(F.filter(F.split("host", "[^a-z]+"), lambda w: w != "")).alias("name"))
    split = saved(name_words(named.select("name").distinct(), saved(counts, "word-counts")), "host-words")
    host_scores = saved(named.join(split, "name").groupBy("host").agg(F.sum(score(F.col("words"))).alias("_host_score")),
                        "host-scores")
    path_words = F.filter(F.split(F.lower("path"), "[^a-z]+"), lambda w: w != "")
    return (with_lookup(rows, host_scores, ["host"])
            .withColumn("score", F.coalesce("_host_score", F.lit(0.0)) + score(path_words))
            .withColumn("rule", rule_column(rules))
            .withColumn("verdict", F.coalesce(rule_column(rules, F.lit(True)),
                                              F.when(F.col("score") > 0, "block").otherwise("allow")))
            .drop("_host_score"))
