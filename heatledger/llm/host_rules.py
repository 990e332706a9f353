"""Quality rules for documents, made stricter on hosts whose documents often fail them.

Every document is measured on its whole text with SQL functions only.  A host's
failure rate is shrunk towards the corpus by a beta prior fitted to all hosts, so
a host with three documents is not judged on three documents.  On a host whose
shrunk rate is high, one failed rule rejects a document; elsewhere it takes two.
A document that passes every rule is kept wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.shared import SPACES, saved, with_lookup

#: Shrunk failure rate from which a host is suspect.
SUSPECT_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the five counts of ``MEASURES``; NULL and blank texts have no words.

    ``n_repeat_words`` counts the words that lie in a window of three words found
    twice or more in the text.  Windows are compared by 64-bit hashes, sorted
    within the row, so a text of n words costs n log n and never leaves its row.
    Columns of ``df`` keep their values, except those named like a result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = df.withColumn("_words", F.filter(F.split(body, SPACES), lambda w: w != ""))
    windows = words.withColumn("_windows", F.expr("""
        sort_array(transform(
            if(size(_words) >= 3, sequence(0, size(_words) - 3), cast(array() as array<int>)),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as i)))"""))
    repeated = windows.withColumn("_repeated", F.expr("""
        filter(_windows, (w, k) -> coalesce(w.h = get(_windows, k - 1).h, false)
                                or coalesce(w.h = get(_windows, k + 1).h, false))"""))
    lines = repeated.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return lines.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(body, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr("""
            size(array_distinct(flatten(transform(_repeated, w -> array(w.i, w.i + 1, w.i + 2)))))""").cast("long"),
    }).drop("_words", "_windows", "_repeated", "_lines")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def failed_rules() -> Column:
    """How many of the softer rules a measured document fails."""
    rules = [
        10 * F.col("n_symbols") > F.col("n_words"),            # a symbol in every tenth word
        F.col("n_symbols") > F.col("n_words"),                 # more symbols than words
        10 * F.col("n_dup_lines") >= F.col("n_words"),         # repeated lines of under ten words
        100 * F.col("n_repeat_words") > 25 * F.col("n_words"),  # a quarter of the words repeated
        ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words")),
    ]
    return sum((r.cast("int") for r in rules), F.lit(0))


def host_rates(df: DataFrame) -> DataFrame:
    """One row per ``_host``: documents, those failing a rule, and the shrunk rate.

    The prior is the beta distribution whose counts would vary as much between hosts as
    theirs do (the method of moments).  Chance alone makes the rates of small hosts differ,
    so only what exceeds it counts.  Where nothing does, every rate is the mean.
    """
    failed = F.col("base_failed") | (F.col("failed_rules") > 0)
    hosts = saved(df.groupBy("_host").agg(F.count(F.lit(1)).alias("n_docs"),
                                          F.sum(failed.cast("long")).alias("n_failed")), "host-failures")
    n, failures = F.col("n_docs").cast("double"), F.col("n_failed")
    hosts_seen, docs, squares, mean = hosts.agg(F.count(F.lit(1)), F.sum(n), F.sum(n * n), F.sum(failures) / F.sum(n)).first()
    alike = 0.0  # correlation of two documents of one host
    if mean and mean < 1:
        spread = hosts.agg(F.sum(n * (failures / n - mean) ** 2)).first()[0] / (mean * (1 - mean))
        informative = docs - squares / docs - (hosts_seen - 1)
        alike = (spread - (hosts_seen - 1)) / informative if informative > 1e-9 * docs else 0.0
    strength, mean = min(max(1 / alike - 1, 1.0), 1e6) if alike > 0 else 1e6, mean or 0.0
    return hosts.withColumn("host_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judged(df: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed``, ``failed_rules``, ``host_rate`` and ``kept`` to measured rows.

    The rows are computed once and saved with all their columns, so drop those
    not needed later (the text, if only the verdict counts).  Rows without a host
    count as one host; repeated rows each count.  Older columns of these names go.
    """
    rows = saved(df.drop("host_rate", "kept").withColumns({
        "_host": F.coalesce(F.col(host).cast("string"), F.lit("")),
        "base_failed": base_failed(),
        "failed_rules": failed_rules()}), "measured-documents")
    rates = host_rates(rows).select("_host", "host_rate")
    allowed = F.when(F.col("host_rate") >= SUSPECT_RATE, 0).otherwise(1)
    return (with_lookup(rows, rates, ["_host"]).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") <= allowed)))
