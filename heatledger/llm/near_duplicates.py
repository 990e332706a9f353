"""Near duplicates: texts whose word shingles overlap by a given share.

1. Every text becomes a set of hashed shingles.  Texts with equal sets form one class,
   of which one stands for all.
2. 128 universal hash minima of each set are cut into 32 bands.  Texts that agree on a
   band are candidates; two texts at the threshold of 0.8 miss each other once in 20
   million pairs.
3. In each band's groups everyone is first compared with the group's smallest id, which
   joins most copies without listing pairs.  A signature, the least shingle in each of 1024
   bins, sorts out pairs; the full sets confirm a link.
   Texts whose groups still hold several components are then grouped by their rarest shingles,
   one of which similar texts must share.  Two rounds compare everyone with a single member
   of each such group, the last one all who are still apart.
4. Linked texts are joined to components by large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.byte_bpe import on_text
from heatledger.llm.components import roots
from heatledger.llm.shared import passing_tables, saved, with_lookup

BANDS, ROWS = 32, 4

#: Bins of a signature, and how far its estimate may lie below the threshold: five
#: standard deviations.
BINS, SLACK = 1024, 0.07

#: Buckets in which shingles are counted.
COUNTERS = 2 ** 20

_draw = np.random.default_rng(20_240_501)
FACTORS = _draw.integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 2 ** 63, BANDS * ROWS, dtype=np.uint64)
MIX, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each position of equally long arrays; their order counts."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = (total ^ part) * MIX
        total ^= total >> HALF
    return total


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle, one without words none.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    return np.unique(mixed([hashes[k:len(words) - size + 1 + k] for k in range(size)])) if size else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """A byte of the least shingle in each bin; 0 for an empty bin."""
    marks = np.zeros(BINS, np.uint8)
    _, least = np.unique(found % np.uint64(BINS), return_index=True)
    chosen = found[least]
    marks[chosen % np.uint64(BINS)] = 1 + (chosen >> np.uint64(20)) % np.uint64(255)
    return marks


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over the shingles."""
    least = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint64)
    for at in range(0, len(found), 256):
        least = np.minimum(least, ((found[at:at + 256, None] * FACTORS + SHIFTS) >> HALF).min(axis=0))
    return least


def signed(df: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Replace the text by ``n_shingles``, ``set_key``, ``bands`` and ``signature``."""
    number = np.arange(BANDS, dtype=np.uint64)

    def sign(value: str) -> tuple:
        found = shingles(value, size)
        if not len(found):
            return 0, None, None, None
        bands = mixed([number, *minima(found).reshape(BANDS, ROWS).T]).view(np.int64)
        return len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), bands, signature(found).tobytes()

    return on_text(df, sign, [("n_shingles", pa.int64(), "long"), ("set_key", pa.string(), "string"),
                              ("bands", pa.list_(pa.int64()), "array<bigint>"),
                              ("signature", pa.binary(), "binary")], text)


def alike(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The estimated overlap of two sets, row by row: equal bins among those in use."""
    used = np.count_nonzero(first | second, axis=1)
    return np.count_nonzero((first == second) & (first > 0), axis=1) / np.maximum(used, 1)


def plausible(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose signatures agree on a share of at least ``least``."""
    marks = classes.select("id", "signature")
    both = (pairs.join(marks.toDF("a", "_first"), "a").join(marks.toDF("b", "_second"), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS)
                             for c in ("_first", "_second"))
            yield batch.select(["a", "b"]).filter(pa.array(alike(first, second) >= least))

    return both.mapInArrow(compare, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The saved ``pairs`` whose full shingle sets overlap by at least ``percent`` of their union."""
    if pairs.isEmpty():
        return pairs
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    sets = saved(on_text(with_lookup(texts, wanted, ["id"], "left_semi"), lambda t: (shingles(t, size).view(np.int64),),
                         [("set", pa.list_(pa.int64()), "array<bigint>")]), "shingle-sets")
    both = (pairs.join(sets.toDF("a", "_first"), "a").join(sets.toDF("b", "_second"), "b")
            .withColumn("_common", F.size(F.array_intersect("_first", "_second"))))
    union = F.size("_first") + F.size("_second") - F.col("_common")
    return both.filter(100 * F.col("_common") >= percent * union).select("a", "b")


def rare_shingles(texts: DataFrame, ids: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, n, token, at``: of each text's shingles the rarest ones, of which similar texts must share one.

    If all sets are sorted alike and two overlap by ``percent`` of their union, they share one of
    their first n - percent * n + 1 shingles.  Sorting by frequency leaves few texts to a shingle,
    even where thousands are nearly similar enough.  Frequencies are counted in ``COUNTERS``
    buckets, a table of fixed size that every task gets.
    """
    sets = saved(on_text(with_lookup(texts, ids, ["id"], "left_semi"), lambda t: (shingles(t, size).view(np.int64),),
                         [("set", pa.list_(pa.int64()), "array<bigint>")]), "open-sets")
    seen = (sets.select(F.explode("set").alias("token")).groupBy(F.pmod("token", F.lit(COUNTERS)).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.uint32)
    counts[seen["bucket"].to_numpy()] = np.minimum(seen["n"].to_numpy(), 2 ** 32 - 1)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, found in zip(batch["id"].to_pylist(), batch["set"]):
                tokens = found.values.to_numpy()
                often = shared.value[tokens % COUNTERS]
                first = np.lexsort((tokens, often))[:len(tokens) - -(-percent * len(tokens) // 100) + 1]
                at = np.nonzero(often[first] > 1)[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key)), pa.array(np.full(len(at), len(tokens))),
                                                  pa.array(tokens[first[at]]), pa.array(at)], names=["id", "n", "token", "at"])

    return saved(sets.select("id", "set").mapInArrow(rarest, "id long, n long, token long, at long"), "rare-shingles")


def placed(members: DataFrame, component: DataFrame, group: str) -> DataFrame:
    """Members of those groups that still hold several components, with their ``root`` and ``_hub``.

    The hub is a member drawn anew whenever the components have changed.
    """
    rows = saved(with_lookup(members, component, ["id"]).withColumn("root", F.coalesce("root", "id")), "placed-members")
    drawn = F.xxhash64("id", "root")
    split = saved(rows.groupBy(group).agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.min_by("id", drawn).alias("_hub"),
                                          F.min_by("root", drawn).alias("_hub_root"), F.min_by("n", drawn).alias("_hub_n"))
                  .filter("_low < _high").drop("_low", "_high"), "split-groups")
    return with_lookup(rows, split, [group], "inner")


def similar_sizes(one: str, two: str, percent: int) -> Column:
    return 100 * F.least(one, two) >= percent * F.greatest(one, two)


def joined(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, root``: the smallest id that links lead to, for every text that is linked with a smaller one."""
    banded = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    groups = saved(banded.groupBy("band").agg(F.min(F.struct("id", "n_shingles")).alias("_hub"), F.count(F.lit(1)).alias("_n"))
                   .filter("_n > 1").select("band", F.col("_hub.id").alias("hub"), F.col("_hub.n_shingles").alias("hub_n")),
                   "band-groups")
    members = saved(with_lookup(banded, groups, ["band"], "inner"), "band-members")
    least = percent / 100 - SLACK
    stars = members.filter((F.col("id") != F.col("hub")) & similar_sizes("n_shingles", "hub_n", percent)).select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(confirmed(saved(plausible(stars, classes, least), "candidates"), texts, size, percent), "links")
    component = roots(links).toDF("id", "root")

    open_ids = saved(placed(members.select("id", "band", F.col("n_shingles").alias("n")), component, "band").select("id").distinct(), "open-ids")
    rare = rare_shingles(texts, open_ids, size, percent)
    pair = [F.least("id", "_other").alias("a"), F.greatest("id", "_other").alias("b")]
    progress = True
    for everyone in (False, False, True):
        if not progress and not everyone:
            continue  # the same hubs would meet again
        met = saved(placed(rare, component, "token"), "open-members")
        if everyone:
            others = met.select("token", F.col("id").alias("_other"), F.col("root").alias("_other_root"), F.col("n").alias("_other_n"),
                                F.col("at").alias("_other_at"))
            # From the first shingle they share on, enough must be left for the overlap.
            left = F.least(F.col("n") - F.col("at"), F.col("_other_n") - F.col("_other_at"))
            met = met.join(others, "token").filter((F.col("id") < F.col("_other")) & (
                (100 + percent) * left >= percent * (F.col("n") + F.col("_other_n"))))
        else:
            met = met.withColumnsRenamed({"_hub": "_other", "_hub_root": "_other_root", "_hub_n": "_other_n"})
        pairs = met.filter((F.col("root") != F.col("_other_root")) & similar_sizes("n", "_other_n", percent)).select(*pair).distinct()
        found = saved(confirmed(saved(plausible(pairs, classes, least), "candidates"), texts, size, percent), "links")
        if progress := not found.isEmpty():
            links = links.unionAll(found)
            component = roots(links).toDF("id", "root")
    return component


def classified(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row; the text goes.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks the row
    that has it.  A row without words, or without an id, is linked with nothing and
    kept.  Rows that repeat an id are taken as texts of their own that share it.  Columns of
    ``df`` named ``set_key``, ``bands``, ``signature``, ``_id`` or like a result are not returned.
    """
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    with passing_tables():
        signatures = saved(signed(df.withColumn("_id", F.col(key).cast("long")), size, text), "signatures")
        classes = saved(signatures.filter("n_shingles > 0 and _id is not null").groupBy("set_key").agg(
            F.min_by(F.struct(F.col("_id").alias("id"), "n_shingles", "bands", "signature"), "_id").alias("_row"))
            .select("set_key", "_row.*"), "text-classes", keep=True)
        rows = saved(signatures.drop("bands", "signature"), "signed-rows", keep=True)
    with passing_tables():
        component = joined(classes, texts, size, percent)
        of_class = saved(with_lookup(classes.select("set_key", "id"), component, ["id"])
                         .select("set_key", F.coalesce("root", "id").alias("_root")), "class-components", keep=True)
    return (with_lookup(rows, of_class, ["set_key"])
            .withColumn("component_id", F.when(F.col("_id").isNotNull(), F.coalesce("_root", "_id")))
            .withColumn("kept", F.col("_id").eqNullSafe(F.col("component_id")))
            .drop("set_key", "_id", "_root"))
