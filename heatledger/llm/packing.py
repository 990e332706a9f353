"""Packing tokenized documents into training sequences of fixed length.

Each partition keeps a fixed number of open windows.  A document first fills whole
sequences; what remains goes to the window it fits best.  When it fits nowhere, the
fullest window is topped up with the start of it and emitted.  The windows still open
at the end are merged in a second, small step.  A document may be cut, but every token
lies in exactly one piece, and only the last few sequences of a group are not full.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from heatledger.llm.byte_bpe import WordCache, byte_characters
from heatledger.llm.shared import saved

SEQUENCE, OPEN_WINDOWS = 4096, 32

#: Open windows merged together; they hold at most 4 MB of ids.
MERGED_WINDOWS = 256

#: How the vocabulary splits text without white space into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

FIELDS = [("start", pa.int64(), "long"), ("length", pa.int64(), "long"), ("ids_crc32", pa.int64(), "long"),
          ("doc_tokens", pa.int64(), "long"), ("sequence_id", pa.int64(), "long"), ("offset", pa.int64(), "long"),
          ("ids", pa.binary(), "binary")]


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` vocabulary that drops white space.

    As white space separates words in such a vocabulary, each stretch between spaces
    is encoded once and remembered.  Stretches of plain letters skip the library's
    normalizer, which would leave them as ``str.lower`` does.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bytes = {b: c for c, b in byte_characters().items()}
        self.pieces = WordCache(self._piece, 16_000_000)
        self.words = WordCache(self._word, 64_000_000)

    def _piece(self, piece: str) -> bytes:
        spelled = "".join(map(self.bytes.__getitem__, piece.encode()))
        return array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        if max(word) < "İ" and word.isalpha():
            return self._piece(word.lower())
        if max(word) < "İ" and "<|" not in word:
            return b"".join(map(self.pieces.__getitem__, WORDS.findall(word.lower())))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split(" ")))


_tokenizers: dict[int, WordTokenizer] = {}


def tokenizer(spec: str) -> WordTokenizer:
    """The vocabulary loaded once in this process."""
    key = zlib.crc32(spec.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(spec)
    return _tokenizers[key]


class Packer:
    """Bounded-space best-fit packing.  A piece is (row, start, ids, document length)."""

    def __init__(self, length: int = SEQUENCE, windows: int = OPEN_WINDOWS):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list[tuple]]] = []  # tokens held, pieces

    def add(self, row, ids: bytes) -> Iterator[list[tuple]]:
        """Place one document and yield the sequences that it completes."""
        total, at = len(ids) // 4, 0
        while total - at >= self.length:
            yield [(row, at, ids[4 * at:4 * (at + self.length)], total)]
            at += self.length
        if at == total:
            return
        rest = total - at
        fitting = [(held, k) for k, (held, _) in enumerate(self.open) if held + rest <= self.length]
        if not fitting and len(self.open) >= self.windows:
            k = max(range(len(self.open)), key=lambda i: self.open[i][0])
            held, pieces = self.open.pop(k)
            cut = at + self.length - held
            yield [*pieces, (row, at, ids[4 * at:4 * cut], total)]
            at, rest = cut, total - cut
        held, pieces = self.open.pop(max(fitting)[1]) if fitting else (0, [])
        pieces.append((row, at, ids[4 * at:], total))
        if held + rest == self.length:
            yield pieces
        else:
            self.open.append((held + rest, pieces))


def merged(pieces: list[tuple], length: int = SEQUENCE) -> Iterator[list[tuple]]:
    """Lay pieces end to end and cut them into sequences.

    All but the last are full; the last is cut at powers of two, which need no padding.
    """
    left = sum(len(ids) // 4 for _, _, ids, _ in pieces)
    size, held, sequence = 0, 0, []
    for row, start, ids, total in pieces:
        at = 0
        while at < len(ids) // 4:
            if held == size:
                size, held, sequence = length if left >= length else 1 << (left.bit_length() - 1), 0, []
            take = min(size - held, len(ids) // 4 - at)
            sequence.append((row, start + at, ids[4 * at:4 * (at + take)], total))
            at, held, left = at + take, held + take, left - take
            if held == size:
                yield sequence


def packed(df: DataFrame, vocabulary: str, end_id: int = 2, text: str = "text", keep_ids: bool = True,
           length: int = SEQUENCE, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenize every text, add ``end_id`` and pack the ids; one row per piece.

    A piece has its row's other columns, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and, if asked for, ``ids`` as little-endian unsigned 32-bit integers.  NULL and blank
    texts are just ``end_id``.  Columns of ``df`` with these names are replaced.
    """
    own = [c for c in df.columns if c != text and c not in {n for n, _, _ in FIELDS}]
    rows = df.select(text, *own)
    schema = StructType([*rows.schema[1:], *StructType.fromDDL(", ".join(f"{n} {sql}" for n, _, sql in FIELDS))])
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    end = array("I", [end_id]).tobytes()

    def batch_of(sequences: list[tuple[int | None, list[tuple]]], types: list[pa.Field], ids_too: bool) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(len(types) + len(FIELDS))]
        for sequence_id, pieces in sequences:
            offset = 0
            for row, start, ids, total in pieces:
                values = (*row, start, len(ids) // 4, zlib.crc32(ids), total, sequence_id, offset,
                          ids if ids_too or sequence_id is None else None)
                for column, value in zip(columns, values):
                    column.append(value)
                offset += len(ids) // 4
        kinds = [*(t.type for t in types), *(kind for _, kind, _ in FIELDS)]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=[*(t.name for t in types), *(n for n, _, _ in FIELDS)])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokenizer(spec.value).encode, Packer(length, windows)
        number, types = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            types, full, held = list(batch.schema)[1:], [], 0
            for k in range(batch.num_rows):
                row = tuple(c[k].as_py() for c in batch.columns[1:])
                for pieces in packer.add(row, encode(batch.column(0)[k].as_py() or "") + end):
                    full.append((number, pieces))
                    number, held = number + 1, held + 1
                if held >= 128:  # 2 MB of ids
                    yield batch_of(full, types, keep_ids)
                    full, held = [], 0
            yield batch_of(full, types, keep_ids)
        if packer.open:
            yield batch_of([(None, pieces) for _, pieces in packer.open], types, True)

    first = saved(rows.mapInArrow(fill, schema), "packed-windows")
    full, rest = first.filter("sequence_id is not null"), first.filter("sequence_id is null")
    groups = max(1, -(-int(rest.agg(F.sum("length")).first()[0] or 0) // (MERGED_WINDOWS * length)))

    def merge(group: tuple, table: pa.Table) -> pa.Table:
        types = [table.schema.field(c) for c in own]
        place = table.select([*own, "start", "ids", "doc_tokens"]).to_pylist()
        pieces = [(tuple(p[c] for c in own), p["start"], p["ids"], p["doc_tokens"]) for p in place]
        number = -1 - (group[0].as_py() << 40)
        made = [(number - k, sequence) for k, sequence in enumerate(merged(pieces, length))]
        return pa.Table.from_batches([batch_of(made, types, keep_ids)])

    key = F.pmod(F.xxhash64("start", "ids_crc32", "doc_tokens", *own), F.lit(groups)).cast("long")
    both = full.unionByName(rest.groupBy(key.alias("_group")).applyInArrow(merge, schema))
    return both if keep_ids else both.drop("ids")
