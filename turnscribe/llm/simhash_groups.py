"""Near-duplicate groups by SimHash with covering locality-sensitive hashing.

Documents get a 64-bit SimHash of their word shingles. Two fingerprints are linked when they
differ in at most ``radius`` bits. Candidates meet in hash tables whose keys keep a fixed set
of bits; the sets are built so that *every* pair within the radius agrees on all bits of at
least one set, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.llm.components import connected_components
from turnscribe.llm.texts import free_name, per_document, read_documents
from turnscribe.session import stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64

# A bucket with more distinct fingerprints is split further (see ``links_within``). Inside
# such a bucket at most 16 bits are left free after the split, so no part can be larger.
LARGEST_BUCKET = 1 << 16

# Stands for a missing id where rows are compared.
NO_ID = -(1 << 63)


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) words' shingles, repeats counted.

    A bit is set when more than half of the shingles' hashes have it. A text with fewer
    words than a shingle is one shingle; a text without words has the value 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-n] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[n - 1:].tolist())], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int = RADIUS, positions: tuple[int, ...] = tuple(range(BITS))) -> list[int]:
    """Bit sets of which every choice of ``radius`` positions leaves at least one untouched.

    Each position gets a non-zero vector of ``radius + 1`` bits, and the set of a vector v
    holds the positions whose vector has an odd product with v. ``radius`` vectors cannot
    span all ``radius + 1`` dimensions, so some non-zero v has an even product with all of
    them: its set holds none of the chosen positions.
    """
    count = (1 << (radius + 1)) - 1
    return [sum(1 << p for i, p in enumerate(positions) if (1 + i % count & v).bit_count() % 2) for v in range(1, count + 1)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def stars(prints: np.ndarray, ids: np.ndarray, radius: int) -> list[tuple[np.ndarray, int]]:
    """Members and smallest id of every group of two or more linked fingerprints.

    Groups grow from one fingerprint at a time, which is compared with those not yet in any
    group; a dense bucket is so used up after a few comparisons, and no list of all pairs
    is made.
    """
    left, out = np.arange(len(prints)), []
    while len(left) > 1:
        members, left, k = [left[:1]], left[1:], 0
        todo = [members[0][0]]
        while k < len(todo) and len(left):
            near = np.bitwise_count(prints[left] ^ prints[todo[k]]) <= radius
            k += 1
            if near.any():
                members.append(left[near])
                todo.extend(left[near].tolist())
                left = left[~near]
        if len(members) > 1:
            group = ids[np.concatenate(members)]
            out.append((group, int(group.min())))
    return out


def links_within(buckets: DataFrame, radius: int, largest: int | None) -> DataFrame:
    """Links inside each bucket of rows ``mask``, ``bucket``, ``print``, ``id``.

    Rows of a bucket arrive one after another and are held until it ends. Returns ``id``
    and ``linked`` (the smallest id of its group). When a bucket exceeds ``largest``
    fingerprints its rows come back with a null ``linked`` and their ``mask`` and
    ``print``, to be split further.
    """
    names = ["id", "linked", "mask", "print"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), dtype=np.int64)
        oversize = None

        def links(rows: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
            found = []
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    found += stars(rows[2, a:b].view(np.uint64), rows[3, a:b], radius)
            ids = np.concatenate([g[g != m] for g, m in found] or [np.zeros(0, dtype=np.int64)])
            to = np.concatenate([np.full((g != m).sum(), m) for g, m in found] or [np.zeros(0, dtype=np.int64)])
            none = pa.nulls(len(ids), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(to, pa.int64()), none, none], names=names)

        def deferred(rows: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[3]), pa.nulls(rows.shape[1], pa.int64()), pa.array(rows[0]), pa.array(rows[2])], names=names)

        for b in batches:
            rows = np.stack([b.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
            rows = np.concatenate([held, rows], axis=1)
            if oversize is not None:
                same = (rows[0] == oversize[0]) & (rows[1] == oversize[1])
                if same.any():
                    yield deferred(rows[:, same])
                rows = rows[:, ~same]
            if not rows.shape[1]:
                held = rows
                continue
            new = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
            edges = np.concatenate([[0], new])
            yield links(rows, edges)
            held = rows[:, edges[-1]:]
            if largest is not None and held.shape[1] > largest:
                oversize = held[:2, 0].copy()
                yield deferred(held)
                held = held[:, :0]
        yield links(held, np.array([0, held.shape[1]]))

    dealt = buckets.select("mask", "bucket", "print", "id").repartition("mask", "bucket").sortWithinPartitions("mask", "bucket")
    return dealt.mapInArrow(run, "id bigint, linked bigint, mask bigint, print bigint")


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, largest: int = LARGEST_BUCKET) -> DataFrame:
    """``id`` and ``linked`` such that linked ids connect exactly the near fingerprints.

    ``prints`` has one row per distinct ``print`` with its ``id``. Buckets over ``largest``
    are dealt again with the masks that cover their remaining free bits.
    """
    masks = covering_masks(radius)
    bits = F.explode(F.array(*[F.lit(signed(m)).cast("long") for m in masks]))
    keyed = prints.select("id", "print", bits.alias("mask"))
    first = stored(links_within(keyed.withColumn("bucket", F.col("print").bitwiseAND(F.col("mask"))), radius, largest))
    found, split = first.where("linked IS NOT NULL"), first.where("linked IS NULL")
    finer = [(signed(m), signed(m | s)) for m in masks
             for s in covering_masks(radius, tuple(p for p in range(BITS) if not m >> p & 1))]
    finer_masks = prints.sparkSession.createDataFrame(finer, "mask long, finer long")
    again = split.join(F.broadcast(finer_masks), "mask").select(
        "id", "print", F.col("finer").alias("mask"), F.col("print").bitwiseAND(F.col("finer")).alias("bucket"))
    return found.unionByName(links_within(again, radius, None)).select("id", "linked").distinct()


def marked_rows(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, a hash ``text_key`` of the text, and the fingerprint ``print`` of every row, stored."""
    def make():
        return lambda text: (simhash(text, shingle),)

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    return stored(per_document(keyed, ["doc_id", "text_key"], make, {"print": pa.int64()}))


def first_rows(marked: DataFrame, radius: int) -> DataFrame:
    """Every distinct ``print`` with the ``first`` row of its group: smallest id, null last, then smallest text hash.

    Fingerprints are linked, not rows, so rows that share an id have nothing in common but that.
    """
    order = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    prints = stored(marked.groupBy("print").agg(order))
    components = connected_components(fingerprint_links(prints.select("print", F.col("print").alias("id")), radius))
    rooted = stored(prints.join(components.withColumnRenamed("id", "print"), "print", "left").withColumn("component", F.coalesce("component", "print")))
    return rooted.select("print", "component").join(rooted.groupBy("component").agg(F.min("first").alias("first")), "component").drop("component")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``print`` and ``group`` (smallest id reachable, null where no row has one) of every row.

    Null and empty texts have the fingerprint 0 and are linked like any other.
    """
    marked = marked_rows(docs, shingle)
    return marked.join(first_rows(marked, radius), "print").select("doc_id", "print", F.col("first.doc_id").alias("group"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest id, with the same columns."""
    keys = free_name(docs, "row_id"), free_name(docs, "row_text")
    kept = first_rows(marked_rows(docs, shingle), radius).select(
        F.coalesce("first.doc_id", F.lit(NO_ID)).alias(keys[0]), F.col("first.text_key").alias(keys[1])).distinct()
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), F.xxhash64("text")
    return docs.withColumns(dict(zip(keys, own))).join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))
