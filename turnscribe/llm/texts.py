"""Helpers shared by the text operators: per-document Arrow functions and column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Arrow types of result columns and their SQL names.
SQL_NAMES = {
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.string()): "array<string>",
    pa.list_(pa.float64()): "array<double>",
    pa.list_(pa.int32()): "array<int>",
    pa.list_(pa.int64()): "array<bigint>",
}

# Texts converted to Python objects at a time, so that a batch of very long texts is
# never held twice.
ROWS_AT_ONCE = 512


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select(*columns)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def per_document(docs: DataFrame, keep: Sequence[str], make: Callable[[], Callable[..., tuple]],
                 outputs: dict[str, pa.DataType], texts: Sequence[str] = ("text",)) -> DataFrame:
    """One result row for each row of ``docs``: the ``keep`` columns, then ``outputs``.

    ``make`` runs once per task and returns the function of a row's texts (null is
    given as ``''``) that returns the output values. Rows stream through in Arrow
    batches; nothing is gathered.
    """
    thin = docs.select(*keep, *[c for c in texts if c not in keep])
    kept = {f.name: f.dataType.simpleString() for f in thin.schema.fields}
    schema = ", ".join([*(f"`{c}` {kept[c]}" for c in keep), *(f"`{c}` {SQL_NAMES[t]}" for c, t in outputs.items())])
    keep, texts = list(keep), list(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = make()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                b = whole.slice(start, ROWS_AT_ONCE)
                rows = [one(*(x or "" for x in row)) for row in zip(*(b.column(c).to_pylist() for c in texts))]
                made = [pa.array(v, t) for v, t in zip(zip(*rows), outputs.values())]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *made], names=[*keep, *outputs])

    return thin.mapInArrow(run, schema)


SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def words(text: str) -> list[bytes]:
    """UTF-8 words between the characters space and U+0009 to U+000D."""
    return text.encode("utf-8", "surrogatepass").split()


def shingle_hashes(text: str, n: int, base: np.uint64, powers: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ``n``-word shingle of ``text``, without making the strings.

    Bytes of words (the first of each marked) are digits of a polynomial modulo 2**64;
    prefix sums give each shingle's value, scaled to a common position with the inverse
    powers and then mixed. ``powers`` holds the base's powers and its inverse's powers
    (see ``power_table``) and must cover the text. Fewer than ``n`` words make one
    shingle; no word makes none.
    """
    buf = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~SEPARATOR[buf]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    digits = (buf.astype(np.uint64) + first * np.uint64(256) + np.uint64(1))[inside]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(digits) + 1, dtype=np.uint64)
    np.cumsum(digits * powers[0, : len(digits)], out=total[1:])
    edges = np.append(starts, len(digits))
    n = min(n, len(starts))
    begin, end = edges[:-n], edges[n:]
    return mixed((total[end] - total[begin]) * powers[1, begin] + (end - begin).astype(np.uint64))


def power_table(base: int, size: int) -> np.ndarray:
    """Powers of an odd ``base`` (row 0) and of its inverse (row 1) modulo 2**64."""
    out = np.ones((2, size), dtype=np.uint64)
    for row, b in enumerate((base, pow(base, -1, 1 << 64))):
        np.multiply.accumulate(np.full(size - 1, b, dtype=np.uint64), out=out[row, 1:])
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """``shingle_hashes`` with a power table that grows with the longest text seen."""

    def __init__(self, n: int, base: int = 0x9E3779B97F4A7C15):
        self.n, self.base, self.powers = n, base, power_table(base, 1 << 16)

    def __call__(self, text: str) -> np.ndarray:
        if 4 * len(text) >= self.powers.shape[1]:
            self.powers = power_table(self.base, 8 * len(text))
        return shingle_hashes(text, self.n, self.base, self.powers)
