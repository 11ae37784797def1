"""Byte-level BPE encoding of whole documents over overlapping chunks, and decoding.

A text is cut into chunks that overlap. Every chunk is split into pre-tokens from its own
start, so chunks need not wait for each other; where two neighbours agree on a pre-token
boundary they agree on all later ones, and the text is stitched there. The pieces between
stitches are then encoded on their own. The result equals encoding the text at once, while
the work per piece stays bounded however long the document is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.llm.texts import per_document, read_documents

# The pre-token pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Characters per chunk, and how far a chunk runs into the next one.
CHUNK = 32_768
OVERLAP = 1_024

# A pre-token's end can depend on this many characters behind it (an apostrophe followed by
# two letters), so boundaries nearer than that to a cut are not trusted.
LOOKAHEAD = 3

# White space of at least this length is encoded apart.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_SPACE},}}")

# Controls that regular-expression engines class differently as white space.
DISPUTED = frozenset("\x1c\x1d\x1e\x1f")


def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``, also where white space is too long for the encoding's own splitter.

    By the pattern, white space before other characters is a pre-token up to its last character,
    and at the end of the text as a whole. Such a pre-token is encoded without the splitter.
    """
    if len(text) <= LONG_SPACE:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
    ids, start = [], 0
    for run in LONG_SPACES.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [encoding.encode_to_numpy(text[start:run.start()], disallowed_special=()), encoding._encode_single_piece(text[run.start():end])]
        start = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[start:], disallowed_special=())]).astype(np.int32)


def boundaries(pattern: regex.Pattern, text: str, start: int, end: int) -> list[int]:
    """Ends of the pre-tokens of ``text[start:end]``, as positions in ``text``."""
    return [m.end() + start for m in pattern.finditer(text[start:end], concurrent=True)]


def stitch_points(pattern: regex.Pattern, text: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                  pool: ThreadPoolExecutor | None = None) -> list[int]:
    """Positions where ``text`` can be cut so that its pieces encode like the whole.

    Each chunk's boundaries are found independently (in parallel with a ``pool``). A cut
    is the first boundary that a chunk shares with its predecessor inside their overlap,
    behind a character other than white space (a white-space run splits differently at
    the end of a text). Where none is shared, as inside a very long word, the predecessor
    is continued over the following chunks, doubling its length each time. ``chunk`` must
    exceed ``overlap``.
    """
    if len(text) <= chunk:
        return [0, len(text)]
    spans = [(s, min(len(text), s + chunk + overlap)) for s in range(0, len(text), chunk)]
    found = list((pool.map if pool else map)(lambda span: boundaries(pattern, text, *span), spans))
    cuts, known, known_end, k = [0], found[0], spans[0][1], 1
    while k < len(spans):
        start, end = spans[k]
        sure = known_end if known_end == len(text) else known_end - LOOKAHEAD
        trusted = {p for p in known if start < p <= sure}
        shared = next((p for p in found[k] if p in trusted and not text[p - 1].isspace()
                       and DISPUTED.isdisjoint(text[p - 1:p + 1])), None)
        if shared is not None:
            cuts.append(shared)
            known, known_end, k = found[k], end, k + 1
        elif known_end == len(text):
            break
        else:
            last = max((p for p in known if cuts[-1] < p <= sure), default=cuts[-1])
            known_end = min(len(text), last + 2 * (known_end - last) + chunk)
            known = boundaries(pattern, text, last, known_end)
            k = max(k, (known_end - overlap) // chunk)
    return [*cuts, len(text)]


class ChunkedEncoder:
    """Encodes texts piece by piece; ``threads`` chunks of one text are split at a time."""

    def __init__(self, encoding: tiktoken.Encoding, chunk: int = CHUNK, overlap: int = OVERLAP, threads: int = 1):
        self.encoding, self.chunk, self.overlap = encoding, chunk, overlap
        self.pattern = regex.compile(encoding._pat_str)
        self.pool = ThreadPoolExecutor(threads) if threads > 1 else None

    def __call__(self, text: str) -> np.ndarray:
        cuts = stitch_points(self.pattern, text, self.chunk, self.overlap, self.pool)
        return np.concatenate([encode_text(self.encoding, text[a:b]) for a, b in zip(cuts, cuts[1:])])


def encode_texts(docs: DataFrame, encoding: tiktoken.Encoding, keep: list[str], text: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP, threads: int = 1) -> DataFrame:
    """The ``keep`` columns and ``ids array<int>`` of every row; a null text gives no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(encoding)

    def make():
        encode = ChunkedEncoder(shared.value, chunk, overlap, threads)
        return lambda t: (encode(t),)

    return per_document(docs, keep, make, {"ids": pa.list_(pa.int32())}, (text,))


def decode_ids(encoded: DataFrame, encoding: tiktoken.Encoding, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``data binary``: the ids' byte strings one after another.

    The bytes of one id need not be whole characters, so they are joined before anything
    reads them as text. Null ids give no bytes; an unknown id fails.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(encoding)

    def make():
        decode = shared.value.decode_bytes
        return lambda ids: (decode(list(ids)),)

    return per_document(encoded, keep, make, {"data": pa.binary()}, ("ids",))


def round_trip(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Encodes and decodes ``docs``: ``doc_id``, the ``ids``, their count and digests.

    ``ids_sha256`` is the digest of the decimal ids joined by spaces, ``decoded_sha256``
    that of the decoded bytes. A null text counts as empty, repeated rows give repeated
    results, other columns are not read, and an empty table gives no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding)

    def make():
        encode, decode = ChunkedEncoder(shared.value), shared.value.decode_bytes

        def both(text: str) -> tuple[np.ndarray, str]:
            ids = encode(text)
            return ids, hashlib.sha256(decode(ids.tolist())).hexdigest()

        return both

    # Both ways in one pass, so a task needs one Python process and the ids are sent once.
    decoded = per_document(docs, ["doc_id"], make, {"ids": pa.list_(pa.int32()), "decoded_sha256": pa.string()})
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "decoded_sha256",
        "ids",
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents' ids and of the bytes they decode to."""
    encoding = load_encoding(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return round_trip(read_documents(spark, tables_dir, "doc_id", "text"), encoding).drop("ids")
