"""Removing long passages that an earlier document already holds.

A passage repeats if ``window`` words in a row also occur in a document with a smaller id.

Of texts that are equal to the letter only the one with the smallest id is looked at; the
others repeat it as a whole.

1. Every window of words has a phrase of ``PHRASE`` words that only depends on its words:
   the one with the least hash.  A document none of whose phrases occurs in another
   document repeats nothing.
2. The other documents, the candidates, are dealt into shards of some ``SHARD_WORDS`` words.
   A count of their windows by shard confirms which ones recur.  Each run of such windows
   is cut as a passage from the first document that has it, once for each shard that needs it.
3. Each shard compiles the phrases of its passages into an Aho-Corasick automaton and streams
   its documents past it.  Where a phrase is found, the windows around it are compared with
   the windows of the passages.

Each document is thus read by one automaton, which holds no more than the shard's documents can
contain.  Passages and phrases that very many documents share are counted before they are
shuffled and reach each shard once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatledger.llm.byte_bpe import on_text
from heatledger.llm.near_duplicates import mixed
from heatledger.llm.shared import saved, with_lookup

WINDOW, PHRASE, SHARD_WORDS = 50, 8, 1_000_000

#: Windows that leave a task at a time.
PORTION = 100_000


def split_words(text: str | None) -> list[bytes]:
    """The stretches between spaces and characters from tab to carriage return, in UTF-8."""
    return (text or "").encode().split()


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` words in a row, put together from runs of 1, 2, 4, ... words."""
    count, block, size, total, done = max(len(hashes) - length + 1, 0), hashes, 1, None, 0
    while count:
        if length & size:
            part = block[done:done + count]
            total, done = part if total is None else mixed([total, part]), done + size
        if done == length:
            return total
        block, size = mixed([block[:-size], block[size:]]), 2 * size
    return np.empty(0, np.uint64)


def least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` values in a row."""
    count, size = max(len(values) - length + 1, 0), 1
    while count and 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:count], values[length - size:length - size + count])


def phrases(hashes: np.ndarray, window: int) -> np.ndarray:
    """The hash of every window's phrase."""
    return least(runs(hashes, PHRASE), window - PHRASE + 1)


class PassageFinder:
    """Finds the windows of some passages in texts.  A passage is its document's id and its words."""

    def __init__(self, passages: list[tuple[int, list[bytes]]], window: int):
        self.window, self.automaton = window, ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        keys, firsts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for first, words in passages:
            hashes = hashed(words)
            keys.append(runs(hashes, window))
            firsts.append(np.full(len(keys[-1]), first))
            found, at = np.unique(runs(hashes, PHRASE), return_index=True)
            for k in at[np.isin(found, phrases(hashes, window))].tolist():
                self.automaton.add_word(self.spelled(words[k:k + PHRASE]))
        self.automaton.make_automaton()
        self.keys, at = np.unique(np.concatenate(keys), return_index=True)
        self.firsts = np.concatenate(firsts)[at]

    @staticmethod
    def spelled(words: list[bytes]) -> str:
        """The words between single spaces, with one character for each byte."""
        return b" ".join([b"", *words, b""]).decode("latin-1")

    def repeated(self, key: int, words: list[bytes]) -> np.ndarray:
        """Which words lie in a window that a document with an id below ``key`` has too."""
        covered = np.zeros(len(words) + 1, np.int64)
        if not len(self.keys) or len(words) < self.window:
            return covered[:-1] > 0
        ends = np.fromiter((end for end, _ in self.automaton.iter(self.spelled(words))), np.int64)
        last = np.searchsorted(np.cumsum([len(w) + 1 for w in words]), ends)
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(last + 1 - self.window, 0), 1)
        np.add.at(near, last + 2 - PHRASE, -1)
        starts = np.nonzero(np.cumsum(near)[:len(words) - self.window + 1])[0]
        wanted = runs(hashed(words), self.window)[starts]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        starts = starts[(self.keys[at] == wanted) & (self.firsts[at] < key)]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + self.window, -1)
        return np.cumsum(covered)[:-1] > 0


def candidates(df: DataFrame, text: str, window: int) -> DataFrame:
    """Rows of ``df`` (``_id``, text) with a phrase that another document has too, and these phrases."""
    marked = saved(on_text(df.filter("_id is not null").select("_id", text), lambda t: (
        np.unique(phrases(hashed(split_words(t)), window)).view(np.int64),), [("_phrases", pa.list_(pa.int64()), "array<bigint>")],
        text).filter(F.size("_phrases") > 0), "phrases").select("_id", F.explode("_phrases").alias("_phrase"))
    common = saved(marked.groupBy("_phrase").agg(F.min("_id").alias("_low"), F.max("_id").alias("_high"))
                   .filter("_low < _high").select("_phrase"), "common-phrases")
    held = saved(with_lookup(marked, common, ["_phrase"], "left_semi").groupBy("_id").agg(
        F.collect_set("_phrase").alias("_phrases")), "held-phrases")
    # Spark copies this lookup to the executors only if its files are small.
    return saved(df.join(held, "_id").withColumn("_row", F.monotonically_increasing_id()), "candidates")


def confirmed(texts: DataFrame, text: str, window: int) -> DataFrame:
    """``_row, _at, _shard``: recurring windows, where they first occur and which shards need them."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                hashes = hashed(split_words(batch[text][k].as_py()))
                at = np.nonzero(np.isin(phrases(hashes, window).view(np.int64), batch["_phrases"][k].values.to_numpy()))[0]
                keys = runs(hashes, window)[at].view(np.int64)
                fixed = [batch[c][k].as_py() for c in ("_id", "_row", "_shard")]
                for start in range(0, len(at), PORTION):
                    part = slice(start, start + PORTION)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part]), *(pa.array(np.full(len(at[part]), f)) for f in fixed), pa.array(at[part])],
                        names=["_key", "_id", "_row", "_shard", "_at"])

    found = texts.select("_id", "_row", "_shard", "_phrases", text).mapInArrow(
        windows, "_key long, _id long, _row long, _shard long, _at long")
    first = [F.min_by("_row", "_id").alias("_row"), F.min_by("_at", "_id").alias("_at"), F.min("_id").alias("_id")]
    by_shard = saved(found.groupBy("_key", "_shard").agg(*first, F.max("_id").alias("_high")), "windows-by-shard")
    firsts = by_shard.groupBy("_key").agg(*first, F.max("_high").alias("_last")).filter("_id < _last")
    return (by_shard.select("_key", "_shard", "_high").join(firsts, "_key").filter("_id < _high")
            .select("_row", "_at", "_shard"))


def passages(texts: DataFrame, recurring: DataFrame, text: str, window: int) -> DataFrame:
    """``_shard, _id, _passage``: each run of recurring windows that a shard needs, cut from its first document."""
    places = saved(recurring.groupBy("_row").agg(F.collect_list(F.struct("_shard", "_at")).alias("_places")), "passage-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made: list[tuple] = []
            for k in range(batch.num_rows):
                words, places = split_words(batch[text][k].as_py()), batch["_places"][k].values
                shard, at = (places.field(c).to_numpy() for c in (0, 1))
                order = np.lexsort((at, shard))
                shard, at = shard[order], at[order]
                ends = np.nonzero(np.append((np.diff(shard) != 0) | (np.diff(at) != 1), True))[0]
                for start, end in zip([0, *(ends[:-1] + 1)], ends):
                    made.append((shard[end], batch["_id"][k].as_py(), b" ".join(words[at[start]:at[end] + window]).decode()))
            yield pa.RecordBatch.from_arrays([pa.array([m[c] for m in made], kind) for c, kind in enumerate(
                (pa.int64(), pa.int64(), pa.string()))], names=["_shard", "_id", "_passage"])

    return texts.select("_row", "_id", text).join(places, "_row").mapInArrow(cut, "_shard long, _id long, _passage string")


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Keep of every text the words that no earlier document's passage covers, with one space between them.

    Adds ``n_words``, before, and ``n_removed``.  Repeats are looked for in the whole input, not in
    what is left of it.  A passage that only recurs within one document stays, also where
    several rows share the id.  NULL and blank texts become empty.  Rows without an id lose
    nothing and nothing is removed on their account.  Columns of ``df`` named ``n_words`` or
    ``n_removed`` are replaced.
    """
    counts = [("n_words", pa.int64(), "long"), ("n_removed", pa.int64(), "long"), (text, pa.string(), "string")]
    own = [c for c in df.columns if c not in {n for n, _, _ in counts}]
    rows = df.select(F.col(key).cast("long").alias("_id"), F.struct(*own).alias("_own"), text, F.sha2(text, 256).alias("_digest"))
    copied = saved(rows.filter("_id is not null").groupBy("_digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
                   .filter("_first < _last").select("_digest", "_first"), "copied-texts")
    rows = with_lookup(rows, copied, ["_digest"]).select("_id", "_own", text, F.expr("coalesce(_first < _id, false)").alias("_copy"))
    originals = rows.filter("not _copy").drop("_copy")
    texts = candidates(originals, text, window)
    total = texts.agg(F.sum(F.size("_phrases"))).first()[0] or 0
    shards = 1 + total * (window - PHRASE) // 2 // SHARD_WORDS
    texts = texts.withColumn("_shard", F.pmod(F.xxhash64("_row"), F.lit(shards)))
    found = passages(texts, confirmed(texts, text, window), text, window)
    stream = (found.select("_shard", F.lit(True).alias("_is_passage"), "_id", F.lit(None).cast(rows.schema["_own"].dataType).alias("_own"),
                           F.col("_passage").alias(text))
              .unionAll(texts.select("_shard", F.lit(False), "_id", "_own", text))
              .repartition("_shard").sortWithinPartitions("_shard", F.desc("_is_passage")))
    schema = StructType([rows.schema["_own"], *StructType.fromDDL(", ".join(f"`{n}` {sql}" for n, _, sql in counts))])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known, finder = None, [], None
        for batch in batches:
            made, documents = [], np.nonzero(~batch["_is_passage"].to_numpy(zero_copy_only=False))[0]
            for k, own_shard in enumerate(batch["_shard"].to_pylist()):
                if own_shard != shard:
                    shard, known, finder = own_shard, [], None
                number, words = batch["_id"][k].as_py(), split_words(batch[text][k].as_py())
                if batch["_is_passage"][k].as_py():
                    known.append((number, words))
                    continue
                if finder is None:
                    finder, known = PassageFinder(known, window), []
                gone = finder.repeated(number, words)
                made.append((len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()))
            yield pa.RecordBatch.from_arrays(
                [batch["_own"].take(pa.array(documents)), *(pa.array([m[c] for m in made], kind) for c, (_, kind, _) in enumerate(counts))],
                names=schema.names)

    def whole(value: str) -> tuple[int, int, str]:
        words = split_words(value)
        return len(words), 0, b" ".join(words).decode()

    ids = saved(texts.select("_id").distinct(), "candidate-ids")
    others = with_lookup(originals, ids, ["_id"], "left_anti").withColumn("_copy", F.lit(False)).unionByName(rows.filter("_copy"))
    gone = F.col("_copy") & (F.col("n_words") >= window)
    others = (on_text(others.withColumnRenamed(text, "_text"), whole, counts, "_text")
              .withColumns({"n_removed": F.when(gone, F.col("n_words")).otherwise(0), text: F.when(gone, "").otherwise(F.col(text))}))
    columns = ["_own.*", *(f"`{n}`" for n, _, _ in counts)]
    return stream.mapInArrow(locate, schema).select(*columns).unionByName(others.select(*columns))
