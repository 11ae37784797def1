"""Edit distance between two word sequences, in work that follows the number of edits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

# Steps that all diagonals take together before the few with longer equal stretches go on alone.
SHARED_STEPS = 16
UNREACHED = -(1 << 40)


def edit_distance(old: Sequence[str], new: Sequence[str]) -> int:
    """Fewest single-word insertions, deletions and replacements that turn ``old`` into ``new``.

    For 0, 1, 2 and more edits, finds how far ``old`` can be read on each diagonal (the lead
    of ``new`` over ``old``). Each edit opens two more diagonals, so texts with few edits are compared
    in one pass however long they are, and memory follows the number of edits.
    """
    ids: dict[str, int] = {}
    # The last values differ, so no diagonal runs past an end.
    a = np.array([*(ids.setdefault(w, len(ids)) for w in old), -1], dtype=np.int64)
    b = np.array([*(ids.setdefault(w, len(ids)) for w in new), -2], dtype=np.int64)
    n, m = len(a) - 1, len(b) - 1
    lead, read = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for edits in count():
        run_on(a, b, lead, read)
        goal = m - n - int(lead[0])
        if 0 <= goal < len(read) and read[goal] == n:
            return edits
        lead = np.arange(lead[0] - 1, lead[-1] + 2)
        known = np.concatenate([[UNREACHED] * 2, read, [UNREACHED] * 2])
        # An insertion comes from the diagonal below, a deletion from the one above.
        read = np.maximum(np.maximum(known[:-2], known[1:-1] + 1), known[2:] + 1)
        read = np.minimum(read, np.minimum(n, m - lead))
        inside = (lead >= -n) & (lead <= m)
        lead, read = lead[inside], read[inside]


def run_on(a: np.ndarray, b: np.ndarray, lead: np.ndarray, read: np.ndarray) -> None:
    """Moves every reached diagonal over the equal words that follow."""
    on = np.flatnonzero(read + np.minimum(lead, 0) >= 0)
    for _ in range(SHARED_STEPS):
        on = on[a[read[on]] == b[read[on] + lead[on]]]
        if not len(on):
            return
        read[on] += 1
    for k in on.tolist():
        read[k] += equal_words(a[read[k]:], b[read[k] + lead[k]:])


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning, found in pieces of growing size."""
    start, size = 0, 64
    while True:
        end = min(len(a), len(b), start + size)
        differ = np.flatnonzero(a[start:end] != b[start:end])
        if len(differ):
            return start + int(differ[0])
        start, size = end, 2 * size
