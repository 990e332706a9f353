"""Document quality from its passages, by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded by what its characters look
like: shares of character kinds, of pairs of kinds, and of words it has not said before.
A gated attention network learns from document labels alone which passages count, and
scores the weighted passage representation.  Learning uses a bounded sample of the
labelled documents, each with all its passages; scoring reads every document whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.byte_bpe import on_text
from heatledger.llm.shared import saved

PASSAGE_BYTES = 1024

#: Labelled documents to learn from, and the passages they may have together; long documents make them fewer.
TRAINING_DOCUMENTS, TRAINING_PASSAGES = 6000, 200_000


def character_kinds() -> np.ndarray:
    """The kind of every byte of UTF-8 text."""
    kinds = np.zeros(256, np.int64)
    for kind, characters in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                       b" ", b"\n\r", b".,;:'\"()-", b"!?", b"#*$%&", b"|<>{}[]=/\\_~^+@`",
                                       bytes(range(128, 192)), bytes(range(192, 256))], 1):
        kinds[list(characters)] = kind
    return kinds


KINDS = character_kinds()
N_KINDS = int(KINDS.max()) + 1
WIDTH = N_KINDS + N_KINDS ** 2 + 3


def passages(text: str) -> np.ndarray:
    """One row of features for each 1024 bytes; a blank text has one row of zeros."""
    data = text.encode()
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    n = max(1, -(-len(data) // PASSAGE_BYTES))
    out = np.zeros((n, WIDTH), np.float32)
    if not text.strip():
        return out
    which = np.arange(len(kinds)) // PASSAGE_BYTES
    sizes = np.bincount(which, minlength=n)[:, None]
    singles = np.bincount(which * N_KINDS + kinds, minlength=n * N_KINDS).reshape(n, -1)
    pairs = np.bincount((which[1:] * N_KINDS + kinds[1:]) * N_KINDS + kinds[:-1], minlength=n * N_KINDS ** 2)
    out[:, :N_KINDS] = singles / sizes
    out[:, N_KINDS:-3] = pairs.reshape(n, -1) / sizes
    seen: set[bytes] = set()
    for row in range(n):
        words = data[row * PASSAGE_BYTES:(row + 1) * PASSAGE_BYTES].split()
        own = set(words)
        out[row, -3] = len(own) / max(len(words), 1)
        out[row, -2] = len(own - seen) / max(len(own), 1)
        seen |= own
    out[:, -1] = np.log1p(len(data)) / 10
    return out


class AttentionNet:
    """Passage encoder, gated attention over a document's passages, and a logistic score."""

    def __init__(self, width: int = WIDTH, code: int = 24, gate: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.spread = np.zeros(width), np.ones(width)
        self.p = {"E": normal(width, code), "e": np.zeros(code), "V": normal(code, gate), "U": normal(code, gate),
                  "w": normal(gate), "c": normal(code), "b": np.zeros(1)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the documents whose passages begin at ``starts``, with what learning needs."""
        p, x = self.p, np.clip((x - self.mean) / self.spread, -8, 8)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        code = np.tanh(x @ p["E"] + p["e"])
        tanh, gate = np.tanh(code @ p["V"]), 1 / (1 + np.exp(-code @ p["U"]))
        raw = (tanh * gate) @ p["w"]
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        bag = np.add.reduceat(weight[:, None] * code, starts)
        return 1 / (1 + np.exp(-np.clip(bag @ p["c"] + p["b"], -30, 30))), (x, owner, code, tanh, gate, weight, bag)

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p = self.p
        score, (x, owner, code, tanh, gate, weight, bag) = self.forward(x, starts)
        error = (score - labels) / len(labels)
        d_bag = error[:, None] * p["c"]
        d_raw = weight * np.sum((code - bag[owner]) * d_bag[owner], axis=1)
        d_tanh = d_raw[:, None] * p["w"] * gate * (1 - tanh ** 2)
        d_gate = d_raw[:, None] * p["w"] * tanh * gate * (1 - gate)
        d_code = weight[:, None] * d_bag[owner] + d_tanh @ p["V"].T + d_gate @ p["U"].T
        d_in = d_code * (1 - code ** 2)
        return {"E": x.T @ d_in, "e": d_in.sum(0), "V": code.T @ d_tanh, "U": code.T @ d_gate,
                "w": (tanh * gate).T @ d_raw, "c": bag.T @ error, "b": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 128,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> "AttentionNet":
        """Learn from bags of passages and their documents' labels, by Adam."""
        rows = np.concatenate(bags)
        self.mean, self.spread = rows.mean(0), rows.std(0) + 1e-3
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                starts = np.cumsum([0, *(len(bags[i]) for i in chosen[:-1])])
                for k, g in self.gradients(np.concatenate([bags[i] for i in chosen]), starts, labels[chosen]).items():
                    g = g + decay * self.p[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g ** 2 - second[k])
                    self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, text: str) -> float:
        return float(self.forward(passages(text), np.array([0]))[0][0])


def learnable(key: str) -> Column:
    """Whether a row may be learnt from: two thirds of the ids, the rest is held out."""
    return F.crc32(F.col(key).cast("string")) % 3 != 1


def trained(df: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
            documents: int = TRAINING_DOCUMENTS) -> AttentionNet:
    """A network fitted to at most ``documents`` labelled rows, chosen by a hash of their ids.

    Every row is learnt from whole.  Where the rows have more than ``TRAINING_PASSAGES``
    passages together, fewer rows are taken, but at least one.

    Labels other than 0 and 1, and ids that are NULL or labelled both ways, are not
    used.  Without any label the network gives every text about one half.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull() & learnable(key))
              .groupBy(key).agg(F.min(label).alias("_label"), F.max(label).alias("_other"))
              .filter("_label = _other").orderBy(F.xxhash64(key), key).limit(documents).drop("_other"))
    rows = df.select(key, text).join(F.broadcast(chosen), key)  # at most ``documents`` rows

    def encode(value: str) -> tuple[bytes]:
        return (passages(value).tobytes(),)

    bags = saved(on_text(rows, encode, [("bag", pa.binary(), "binary")], text)
                 .withColumn("_order", F.struct(F.xxhash64(key), key, F.xxhash64("bag"))), "training-passages")
    sizes = bags.select("_order", F.length("bag").alias("_bytes")).orderBy("_order").limit(documents).toPandas()
    fitting = int((sizes["_bytes"].astype("int64").cumsum() <= TRAINING_PASSAGES * WIDTH * 4).sum())
    sample = bags.orderBy("_order").limit(max(fitting, 1)).drop("_order").toPandas()
    if sample.empty:
        return AttentionNet()
    bags = [np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in sample["bag"]]
    return AttentionNet().fit(bags, sample["_label"].to_numpy(float))


def scored(df: DataFrame, net: AttentionNet, text: str = "text") -> DataFrame:
    """Replace the text by ``score``, the chance of label 1; NULL and blank texts get one too."""
    return on_text(df, lambda t: (net.score(t),), [("score", pa.float64(), "double")], text)
