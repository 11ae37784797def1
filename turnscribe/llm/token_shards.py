"""Token ids of a corpus in shard files, each a compressed wavelet matrix.

Documents are sorted by id over all partitions, encoded, closed with an end id and written
in that order. A shard file holds its documents' ids and lengths and their tokens as a
``WaveletMatrix``, so a reader can fetch any token, count a token or find its occurrences
without unpacking the file.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnscribe.llm.texts import read_documents
from turnscribe.llm.wavelet import WaveletMatrix
from turnscribe.session import scratch_path, stored
from turnscribe.sources.documents import file_system, new_file, resolved

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# A shard is closed at the first document end beyond this many tokens.
SHARD_TOKENS = 1 << 22

# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000

# Bytes of text encoded at a time; a longer text is encoded as a whole.
BYTES_AT_ONCE = 1 << 23

SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
SPACE_AFTER_SPACE = f"[{SPACES}] "
WORD_STARTS = re.compile(r"(?<=\S)(?= )")

# Places where pre-tokens always end, whatever surrounds them: behind a Latin letter or digit that
# punctuation or a line break follows, and behind a single line break.
CUTS = re.compile(r"(?<=[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])(?=[!-/:-@\[-`{-~\n])|(?<=\S\n)(?=\S)")


class WordwiseEncoder:
    """Token ids of whole texts from a byte-level ``Tokenizer``, remembering words met before.

    Pre-tokens never hold white space behind another character, so a text can be encoded
    piece by piece when each piece starts at a space that follows such a character. Arrow
    finds the distinct pieces of many texts; those not met before are cut further (see
    ``CUTS``) and what is still new is encoded together. Sent to a task, the encoder
    arrives without memory.
    """

    def __init__(self, tokenizer: Tokenizer, remember: int = REMEMBERED_WORDS):
        self.tokenizer, self.remember, self.known = tokenizer, remember, {}
        names = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.spaced = np.array([(name or "").startswith("\u0120") for name in names])

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def learn(self, pieces: list[str]) -> None:
        """Remembers the ids of pieces that may hold any characters."""
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.known.update(zip(pieces, (np.array(e.ids, dtype="<u4").tobytes() for e in encoded)))

    def learn_words(self, words: list[str]) -> None:
        """Remembers the ids of pieces with a space at their start, a visible character behind it and no other space."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        edges = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in zip(edges, edges[1:])], strict=True))

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; a piece has a space at most at its start, or is cut by ``WORD_STARTS``."""
        known = self.known
        if new := {p: (p,) if p[1:].isalpha() else CUTS.split(p) for p in pieces if p not in known}:
            parts = {part for cut in new.values() for part in cut if part not in known}
            words = [p for p in parts if p[0:1] == " " and p[1:] and not p[1].isspace() and " " not in p[1:]]
            if words:
                self.learn_words(words)
            if rest := list(parts.difference(words)):
                self.learn(rest)
            known.update((p, b"".join([known[part] for part in cut])) for p, cut in new.items() if len(cut) > 1)
        return [known[p] for p in pieces]

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each text."""
        if len(self.known) > self.remember:
            self.known.clear()
        irregular = pc.match_substring_regex(texts, SPACE_AFTER_SPACE)
        split = pc.split_pattern(pc.if_else(irregular, "", texts), " ")
        words, edges = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        ids = self.pieces([" " + word for word in words.dictionary.to_numpy(zero_copy_only=False)])
        # A text's first piece has no space before it; an irregular text counts as one such piece.
        firsts = self.pieces(pc.list_element(split, 0).to_pylist())
        for row in np.flatnonzero(irregular):
            firsts[row] = b"".join(self.pieces(WORD_STARTS.split(texts[row].as_py())))
        order = words.indices.to_numpy().copy()
        order[edges[:-1]] = np.arange(len(ids), len(ids) + len(firsts))
        placed = pa.array([*ids, *firsts], pa.large_binary()).take(pa.array(order))
        ends = np.frombuffer(placed.buffers()[1], "<i8", len(placed) + 1)[edges] // 4
        return np.frombuffer(placed.buffers()[2], "<u4", ends[-1]), np.diff(ends)


def text_groups(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in groups with about ``size`` bytes in the second column."""
    group = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def pack_shard(doc_ids: list[int | None], lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """A shard file: number of documents, their ids (with a flag for none), lengths, tokens."""
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    ids = np.array([d or 0 for d in doc_ids], dtype="<i8")
    return b"".join([struct.pack("<Q", len(doc_ids)), known.tobytes(), ids.tobytes(), lengths.astype("<i8").tobytes(),
                     WaveletMatrix.build(tokens).to_bytes()])


def unpack_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    (n,) = struct.unpack_from("<Q", data)
    known = np.frombuffer(data, np.uint8, n, 8)
    ids = np.frombuffer(data, "<i8", n, 8 + n)
    lengths = np.frombuffer(data, "<i8", n, 8 + 9 * n)
    return [int(d) if k else None for d, k in zip(ids, known)], lengths, WaveletMatrix.from_bytes(data[8 + 17 * n:])


def write_token_shards(docs: DataFrame, tokenizer: Tokenizer, output_dir: str, end_id: int = END_ID,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Writes the token files of ``docs`` and lists them in order: ``part``, ``seq``, ``path``, ``tokens``.

    ``output_dir`` must be reachable by all executors. Files appear under their final name
    only when complete, and a task that runs again writes the same files again. Rows with
    a null id come first, repeated ids lie side by side, a null text is only an end id.
    """
    target = resolved(docs.sparkSession, output_dir).removeprefix("file:")
    # One encoder per worker process: it keeps its memory from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(WordwiseEncoder(tokenizer))
    schema = "part int, seq int, path string, tokens bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = shared.value
        part = TaskContext.get().partitionId()
        files, root = file_system(target)
        # Document ids, their numbers of tokens and the tokens of the open shard.
        held: list[tuple[list[int | None], np.ndarray, np.ndarray]] = []
        size = seq = 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{seq:05d}.wvlt"
            ids, lengths, tokens = zip(*held)
            with new_file(files, f"{root}/{name}") as out:
                out.write(pack_shard([i for some in ids for i in some], np.concatenate(lengths), np.concatenate(tokens)))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([f"{target}/{name}"]), pa.array([size], pa.int64())],
                names=["part", "seq", "path", "tokens"])

        for b in (group for whole in batches for group in text_groups(whole)):
            doc_ids = b.column(0).to_pylist()
            tokens, lengths = encode(b.column(1).fill_null(""))
            tokens, lengths = np.insert(tokens, np.cumsum(lengths), end_id), lengths + 1
            ends, first, start = np.cumsum(lengths), 0, 0
            while first < len(ends):
                last = min(int(np.searchsorted(ends, start + shard_tokens - size)) + 1, len(ends))
                stop = int(ends[last - 1])
                held.append((doc_ids[first:last], lengths[first:last], tokens[start:stop]))
                size += stop - start
                first, start = last, stop
                if size >= shard_tokens:
                    yield close()
                    held, size, seq = [], 0, seq + 1
        if held:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.mapInArrow(run, schema))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in listed files.

    ``start`` counts the tokens of all documents before it, in this and in earlier files;
    the checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, before in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                files, inside = file_system(path)
                with files.open_input_stream(inside) as f:
                    doc_ids, lengths, matrix = unpack_shard(f.read())
                tokens = matrix.tokens().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts + before), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(tasks).mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Writes all documents' token ids as shard files and describes each document from them.

    The files go to ``output_dir``, by default a new folder in the shared scratch folder.
    """
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    return read_token_shards(write_token_shards(docs, tokenizer, output_dir or scratch_path(spark, "token_files")))
