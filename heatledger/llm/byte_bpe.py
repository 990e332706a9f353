"""Encoding and decoding whole texts with a byte-level BPE vocabulary.

The vocabulary is read from the ``tokenizers`` JSON format and compiled into a
``MergeAutomaton``.  Texts are cut into words by the vocabulary's split pattern,
and each word is encoded by walking the automaton.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heatledger.llm.automaton import MergeAutomaton

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class WordCache(dict):
    """Results of ``encode`` by word; starts anew when words and results take some ``size`` bytes."""

    def __init__(self, encode: Callable[[str], bytes | None], size: int = 48_000_000):
        super().__init__()
        self.encode, self.size, self.held = encode, size, 0

    def __missing__(self, word: str) -> bytes | None:
        found = self.encode(word)
        if len(word) < 64:
            if self.held >= self.size:
                self.clear()
                self.held = 0
            self[word] = found
            self.held += 200 + len(word) + len(found or b"")  # two objects and their place in the dictionary
        return found


class ByteBpe:
    """A compiled vocabulary.  ``spec`` is the text of its JSON file."""

    def __init__(self, spec: str):
        stored = json.loads(spec)
        letters = byte_characters()
        vocab = stored["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        made = {a + b for a, b in merges}
        self.automaton = MergeAutomaton(
            {as_bytes(t): i for t, i in vocab.items() if t not in made},
            [(as_bytes(a), as_bytes(b), vocab[a + b]) for a, b in merges])
        #: Strings that are one token wherever a text holds them.
        self.whole = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.whole, key=len, reverse=True))) or r"(?!)")
        self.labels = self.automaton.label | {i: t.encode() for t, i in self.whole.items()}
        self.pieces = WordCache(lambda piece: array("I", self.automaton.encode(piece.encode())).tobytes())
        self.after_space = WordCache(self._after_space)

    def _after_space(self, chunk: str) -> bytes | None:
        """Ids of a space and ``chunk``; None where the space may belong to a longer gap."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            return None
        return b"".join(map(self.pieces.__getitem__, WORDS.findall(" " + chunk)))

    def _plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and first and not first[-1].isspace():
            found = list(map(self.after_space.__getitem__, rest))
            if None not in found:
                return b"".join([*map(self.pieces.__getitem__, WORDS.findall(first)), *found])
        return b"".join(map(self.pieces.__getitem__, WORDS.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers of this machine."""
        out, at = [], 0
        for found in self.cut.finditer(text):
            out += [self._plain(text[at:found.start()]), array("I", [self.whole[found[0]]]).tobytes()]
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def compiled(spec: str) -> ByteBpe:
    """The vocabulary compiled once in this process."""
    return ByteBpe(spec)


def on_text(df: DataFrame, function: Callable[[str], tuple], fields: list[tuple[str, pa.DataType, str]],
            text: str = "text") -> DataFrame:
    """Replace the text by what ``function`` returns for it (NULL counts as empty).

    ``fields`` holds the name, Arrow type and SQL type of each result; a column
    of ``df`` with the name of a result is replaced.  Texts are taken one at a
    time, so a task holds one Arrow batch and no more.
    """
    names = [n for n, _, _ in fields]
    kept = df.select(text, *[c for c in df.columns if c not in (text, *names)])
    schema = StructType([*kept.schema[1:], *StructType.fromDDL(", ".join(f"{n} {sql}" for n, _, sql in fields))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(t.as_py() or "") for t in batch.column(0)]
            made = [pa.array([r[k] for r in rows], kind) for k, (_, kind, _) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], names=[*batch.schema.names[1:], *names])

    return kept.mapInArrow(each, schema)


def encoded(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace the text by ``ids``: little-endian unsigned 32-bit integers, empty for no text."""
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    return on_text(df, lambda t: (compiled(spec.value).encode(t),), [("ids", pa.binary(), "binary")], text)


def digests(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode every text, keeping the number of ids and both SHA-256 digests."""
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def digest(value: str) -> tuple[int, str, str]:
        bpe = compiled(spec.value)
        ids = bpe.encode(value)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

    return on_text(df, digest, [("n_tokens", pa.int64(), "long"), ("ids_sha256", pa.string(), "string"),
                                ("decoded_sha256", pa.string(), "string")], text)
