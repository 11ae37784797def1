"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Equal blocks meet by sorting and get one integer
as their name; then pairs of adjacent names are sorted and named in the same way, until every
text has a single name. Two texts have the same name after the same number of steps exactly
when they are equal: nothing rests on a hash, and no record grows with a text's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.llm.texts import ROWS_AT_ONCE, free_name, read_documents
from turnscribe.session import stored

# Characters that don't count when texts are compared.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

BLOCK_BYTES = 16_384

# Bytes of distinct blocks that a task remembers. A block known to the task is referred to by
# its number instead of being sent again, so even a text with countless copies is sorted
# only about once for each task.
KNOWN_BYTES = 1 << 26


def cut_into_blocks(docs: DataFrame, keep: Sequence[str], text: str = "text", block_bytes: int = BLOCK_BYTES,
                    known_bytes: int = KNOWN_BYTES) -> DataFrame:
    """The ``keep`` columns of every row with its text, without white space, as numbered blocks.

    ``place`` numbers the rows, ``blocks`` holds the numbers of the text's blocks in order,
    ``new`` and ``data`` the numbers and bytes of those not sent before. Also
    ``text_sha256`` of the text without white space. Row and block numbers are unique but
    differ between runs of a task, so the result must be stored before it is used twice.
    """
    raw = free_name(docs.select(*keep), "raw")
    thin = docs.select(*keep, F.col(text).cast("binary").alias(raw))
    made = {"place": pa.int64(), "text_sha256": pa.string(), "blocks": pa.list_(pa.int64()), "new": pa.list_(pa.int64()),
            "data": pa.list_(pa.binary())}
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in thin.schema.fields[:-1])
    keep = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = number = TaskContext.get().partitionId() << 33
        known: dict[bytes, int] = {}
        held = 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                b = whole.slice(start, ROWS_AT_ONCE)
                rows = []
                for content in b.column(raw):
                    solid = (content.as_py() or b"").translate(None, WHITE_SPACE)
                    blocks, new, data = [], [], []
                    for at in range(0, max(len(solid), 1), block_bytes):
                        block = solid[at:at + block_bytes]
                        if block not in known:
                            if held > known_bytes:
                                known, held = {}, 0
                            known[block] = number
                            new.append(number)
                            data.append(block)
                            held, number = held + len(block), number + 1
                        blocks.append(known[block])
                    rows.append((place, hashlib.sha256(solid).hexdigest(), blocks, new, data))
                    place += 1
                arrays = [pa.array(v, t) for v, t in zip(zip(*rows), made.values())]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), *arrays], names=[*keep, *made])

    types = "place bigint, text_sha256 string, blocks array<bigint>, new array<bigint>, data array<binary>"
    return thin.mapInArrow(run, f"{kept}, {types}")


def named_blocks(cut: DataFrame) -> DataFrame:
    """``place``, ``at``, ``left`` (names still to be merged in the text) and ``name`` of every block.

    The name is the smallest number among equal blocks, which the sort brings together.
    """
    sent = cut.select(F.explode(F.arrays_zip("new", "data")).alias("b")).select(F.col("b.new").alias("block"), F.col("b.data").alias("data"))
    names = sent.select("block", F.min("block").over(Window.partitionBy("data")).alias("name"))
    places = cut.select("place", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "block"))
    return places.join(names, "block").select("place", "at", "left", "name")


def named_pairs(names: DataFrame) -> DataFrame:
    """The next, half as long sequence of names: one for each pair of adjacent names.

    Distinct pairs are sorted and numbered. A last name without a neighbour makes a pair of its own.
    """
    half = names.groupBy("place", F.shiftright("at", 1).alias("at"), F.shiftright(F.col("left") + 1, 1).alias("left")).agg(
        F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
        F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
    )
    pairs = stored(half)
    numbered = stored(pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
                      .withColumn("name", F.monotonically_increasing_id()))
    return pairs.join(numbered, ["first", "second"]).select("place", "at", "left", "name")


def text_names(cut: DataFrame) -> DataFrame:
    """``place``, ``steps`` and ``name``: equal ``(steps, name)`` means equal texts."""
    longest = cut.agg(F.max(F.size("blocks"))).first()[0] or 1
    names = stored(named_blocks(cut))
    done = names.where("left = 1").select("place", F.lit(0).alias("steps"), "name")
    for step in range(1, (longest - 1).bit_length() + 1):
        names = stored(named_pairs(names.where("left > 1")))
        done = done.unionByName(names.where("left = 1").select("place", F.lit(step).alias("steps"), "name"))
    return done


def exact_groups(docs: DataFrame, keep: Sequence[str] = ("doc_id",), block_bytes: int = BLOCK_BYTES,
                 known_bytes: int = KNOWN_BYTES) -> DataFrame:
    """The ``keep`` columns of every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows are alike when their texts are equal without white space; a null text is empty. One
    row of each group is ``kept``: the one with the most characters, then the smallest
    ``doc_id`` (null last), whose id is every member's ``keep_id``. Of wholly equal rows one stays. An
    empty table gives no row. ``keep`` may name any columns but those made here.
    """
    own = free_name(docs, "n_code_points")
    sized = docs.withColumn(own, F.coalesce(F.length("text"), F.lit(0)))
    keep = list(dict.fromkeys(["doc_id", *keep]))
    cut = stored(cut_into_blocks(sized, [*keep, own], block_bytes=block_bytes, known_bytes=known_bytes))
    rows = cut.drop("blocks", "new", "data").join(text_names(cut), "place")
    named = stored(rows)
    order = F.struct((-F.col(own)).alias("size"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "place")
    groups = stored(named.groupBy("steps", "name").agg(F.count("*").alias("group_size"), F.min(order).alias("best")))
    return named.join(groups, ["steps", "name"]).select(
        *keep,
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("best.place")).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document with the same text, and which document of the group stays."""
    return exact_groups(read_documents(spark, tables_dir, "doc_id", "text"))
