"""Document fingerprints by one-permutation MinHash with packed low-order bits.

Every word shingle is hashed once; the hash's top bits choose a bin and the smallest hash of
each bin is kept. Empty bins borrow from a bin found by a fixed random probe sequence of
their own (optimal densification), so short texts compare as reliably as long ones. Only the
lowest bits of each bin are stored, and the share of bins that agree by chance is taken out
of the likeness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnscribe.llm.texts import Shingler, mixed, per_document

SHINGLE_WORDS = 5

# Bins per fingerprint; 4 bits are kept of each, which is one hexadecimal digit.
BINS = 256
KEPT_BITS = 4
SEED = 11


class BinSketcher:
    """Hexadecimal fingerprints of texts; a text without words has the fingerprint ``''``."""

    def __init__(self, shingle: int = SHINGLE_WORDS, bins: int = BINS, seed: int = SEED):
        self.hashes, self.bins = Shingler(shingle), bins
        self.edges = (np.arange(bins + 1, dtype=object) * ((1 << 64) // bins))[:-1].astype(np.uint64)
        # Values are hashed anew with their bin, so that two values agree by chance in one bin
        # but not in all bins that borrowed them.
        self.salts = mixed(np.arange(1, bins + 1, dtype=np.uint64))
        self.probes = np.stack([np.random.default_rng([seed, b]).permutation(bins) for b in range(bins)])

    def __call__(self, text: str) -> str:
        hashes = np.sort(self.hashes(text))
        if not len(hashes):
            return ""
        first = np.searchsorted(hashes, self.edges)
        filled = np.diff(np.append(first, len(hashes))) > 0
        source = np.arange(self.bins)
        empty = np.flatnonzero(~filled)
        source[empty] = self.probes[empty, filled[self.probes[empty]].argmax(axis=1)]
        digits = (mixed(hashes[first[source]] + self.salts) & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
        return (digits[0::2] << 4 | digits[1::2]).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share of common shingles (0 to 1) from two fingerprints of equal size.

    Two texts without words are alike, one without words is unlike any other.
    """
    if not a or not b:
        return float(a == b)
    same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    chance = 1 / (1 << KEPT_BITS)
    return float(np.clip((same - chance) / (1 - chance), 0, 1))


def fingerprints(docs: DataFrame, keep: list[str], texts: dict[str, str]) -> DataFrame:
    """The ``keep`` columns and, for each text column in ``texts``, a fingerprint under the given name.

    A null text counts as empty. Equal texts have equal fingerprints.
    """
    def make():
        sketch = BinSketcher()
        return lambda *given: tuple(sketch(t) for t in given)

    return per_document(docs, keep, make, {name: pa.string() for name in texts.values()}, list(texts))


def likenesses(prints: DataFrame, keep: list[str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """The ``keep`` columns and the likeness of each named pair of fingerprint columns."""
    columns = list(dict.fromkeys(c for pair in pairs.values() for c in pair))

    def make():
        places = [(columns.index(a), columns.index(b)) for a, b in pairs.values()]
        return lambda *given: tuple(likeness(given[i], given[j]) for i, j in places)

    return per_document(prints, keep, make, {name: pa.float64() for name in pairs}, columns)
