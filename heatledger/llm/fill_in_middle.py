"""Fill-in-the-middle examples: texts cut at line ends, with the middle moved behind its surroundings.

A text is indexed by a Fenwick tree over blocks of 4 KB, which holds the line ends and
code points of each block.  Going down the tree finds the block of a cut in a few steps;
only that block is then searched for the line end itself.  Where a text is cut, and
whether prefix or suffix comes first, follows from a hash of its row's id, so the same
rows always give the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Marks in front of prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

BLOCK = 4096

FIELDS = [("n", pa.int64(), "long"), ("form", pa.string(), "string"), ("prefix_chars", pa.int64(), "long"),
          ("middle_chars", pa.int64(), "long"), ("example", pa.string(), "string")]


def code_points(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text start a code point."""
    return (data & 0xC0) != 0x80


class LineIndex:
    """Finds the end of any line of a UTF-8 text; text after the last line end is a line too."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = text, block
        data, starts = np.frombuffer(text, np.uint8), np.arange(0, len(text), block)
        counts = [np.add.reduceat(marks, starts, dtype=np.int64) if text else np.zeros(0, np.int64)
                  for marks in (data == ord("\n"), code_points(data))]
        before = np.concatenate([np.zeros((1, 2), np.int64), np.stack(counts, axis=1).cumsum(axis=0)])
        node = np.arange(len(before))
        #: Line ends and code points of the blocks that each node stands for.
        self.tree = (before - before[node - (node & -node)]).tolist()
        ends, self.chars = before[-1].tolist()
        self.lines = ends + (text != b"" and not text.endswith(b"\n"))

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the first ``lines`` lines."""
        if lines >= self.lines:
            return len(self.text), self.chars
        if lines <= 0:
            return 0, 0
        node, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if node + step < len(self.tree) and self.tree[node + step][0] < lines:
                node += step
                lines -= self.tree[node][0]
                chars += self.tree[node][1]
        start = end = node * self.block
        for _ in range(lines):
            end = self.text.index(b"\n", end) + 1
        return end, chars + int(code_points(np.frombuffer(self.text[start:end], np.uint8)).sum())


def example(text: str, draws: list[int], percent: int, suffix_first: int) -> tuple:
    """Lines, form, code points of prefix and middle, and the example made of one text."""
    data = text.encode()
    index = LineIndex(data)
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.lines, "plain", None, None, text
    (first, before), (second, within) = (index.after(k) for k in sorted(d % (index.lines + 1) for d in draws[:2]))
    prefix, middle, suffix = (part.decode() for part in (data[:first], data[first:second], data[second:]))
    if draws[3] % 100 < suffix_first:
        form, made = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    else:
        form, made = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
    return index.lines, form, before, within - before, "".join(made)


def transformed(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                suffix_first: int = 50) -> DataFrame:
    """Replace the text by ``example``; add its ``form``, lines ``n``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are cut, ``suffix_first`` percent of these with the suffix in
    front (``spm``, else ``psm``).  The rest, empty texts, NULL and texts that hold a mark
    themselves stay as they are (``plain``, without counts).  Rows without an id are all
    cut by the same draw.  Columns of ``df`` with these names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)])
    own = [c for c in df.columns if c != text and c not in {n for n, _, _ in FIELDS}]
    rows = df.select(F.col(text).alias("_text"), draws.alias("_draws"), *own)
    schema = StructType([*rows.schema[2:], *StructType.fromDDL(", ".join(f"{n} {sql}" for n, _, sql in FIELDS))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [example(t.as_py() or "", d.as_py(), percent, suffix_first) for t, d in zip(batch[0], batch[1])]
            columns = [pa.array([m[k] for m in made], kind) for k, (_, kind, _) in enumerate(FIELDS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], *columns], names=schema.names)

    return rows.mapInArrow(each, schema)


def restored(made: str = "example", form: str = "form") -> Column:
    """The text that an example was made of."""
    parts = F.split(made, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(made)))
