"""Collocations from depth-truncated suffix trees, built in independent groups of prefixes.

Every word of the corpus starts a suffix, cut after a few words or where its piece ends. Suffixes
are dealt by their first words into groups that fit a memory budget, and each group builds its
part of the suffix tree by itself: sorted suffixes are its leaves, and the total of the leaves
below a node is how often the node's phrase occurs. Two first passes over the texts count hashed
prefixes, short ones and then longer ones made of frequent ones; these counts give the groups, and
show where a suffix can be cut early because nothing longer is frequent.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.llm.texts import ROWS_AT_ONCE, mixed, power_table, read_documents
from turnscribe.session import stored

LONGEST_PHRASE = 5
LEAST_COUNT = 100
TOP_PHRASES = 2_000
UNKNOWN_LANGUAGE = "und"

# Counters of hashed prefixes. They are upper bounds, so a prefix under the least count is surely rare;
# in corpora with far more frequent pairs than counters fewer suffixes can be cut early.
COUNTERS = 1 << 24
PARTS = 256

# Suffixes that a group of prefixes may hold, equal ones counted apart. A group is built in memory.
GROUP_SUFFIXES = 1 << 20

# Text bytes parsed at a time, and distinct suffixes that a task adds up before it sends them on.
PARSED_BYTES = 1 << 20
HELD_SUFFIXES = 1 << 20

# Bytes of parsed text: GAP stands between words, BREAK between pieces, which no phrase crosses. Since
# line feeds are breaks, their byte is free to stand for a zero byte inside a word.
GAP, BREAK = 0, 0x0B
PARSED = bytearray(range(256))
PARSED[0] = 0x0A
PARSED[ord("A"):ord("Z") + 1] = range(ord("a"), ord("z") + 1)
for _byte in b".,;:!?\x0a\x0b\x0c\x0d":
    PARSED[_byte] = BREAK
PARSED[0x20] = PARSED[0x09] = GAP
READABLE = bytes.maketrans(bytes([GAP, 0x0A]), b"\x20\x00")
GAP_BYTE, JOINT = bytes([GAP]), bytes([BREAK])


class Words:
    """Words of parsed text with a hash of each; ``powers`` grows with the longest text seen."""

    def __init__(self):
        self.powers = power_table(0x9E3779B97F4A7C15, 2 * PARSED_BYTES)

    def solid(self, parsed: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The words, each with one GAP behind it, and which words have a successor in their piece."""
        buf = np.frombuffer(parsed, dtype=np.uint8)
        inside = (buf != GAP) & (buf != BREAK)
        behind = np.zeros_like(inside)
        behind[1:] = inside[:-1]
        pieces = np.cumsum(buf == BREAK, dtype=np.int32)[inside & ~behind]
        linked = np.zeros(len(pieces), dtype=bool)
        linked[:-1] = pieces[1:] == pieces[:-1]
        return np.where(inside, buf, GAP).astype(np.uint8)[inside | behind], linked

    def hashes(self, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word of ``solid``."""
        if len(solid) > self.powers.shape[1]:
            self.powers = power_table(0x9E3779B97F4A7C15, 2 * len(solid))
        ends = np.flatnonzero(solid == GAP)
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
        total = np.zeros(len(solid) + 1, dtype=np.uint64)
        np.cumsum((solid.astype(np.uint64) + np.uint64(1)) * self.powers[0, :len(solid)], out=total[1:])
        return starts, ends, mixed((total[ends] - total[starts]) * self.powers[1, starts])


class Prefixes(NamedTuple):
    """What the first passes know of what suffixes begin with.

    ``frequent`` marks the counters of words and pairs that may be frequent, ``longer`` those of longer
    prefixes. ``group`` and ``split`` belong to ranges of the first: the first group, and among
    how many groups the third word divides a range that exceeds the budget.
    """

    frequent: np.ndarray
    longer: np.ndarray
    group: np.ndarray
    split: np.ndarray


def counters_of(prefixes: np.ndarray, lang: str, counters: int) -> np.ndarray:
    return (mixed(prefixes + np.uint64(zlib.crc32(lang.encode()))) & np.uint64(counters - 1)).astype(np.int64)


def extended(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of prefixes with one more word each."""
    return prefixes * np.uint64(3) + words


def chains(hashes: np.ndarray, linked: np.ndarray, lang: str, frequent: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one, two and more words: where prefixes of frequent words and pairs begin, and their counters."""
    counters = counters_of(hashes, lang, len(frequent))
    alive = frequent[counters]
    at = np.flatnonzero(alive)
    yield at, counters[at]
    at = np.flatnonzero(linked & alive)
    at = at[alive[at + 1]]
    prefixes = extended(hashes[at], hashes[at + 1])
    counters = counters_of(prefixes, lang, len(frequent))
    both = frequent[counters]
    at, prefixes = at[both], prefixes[both]
    yield at, counters[both]
    follows = np.zeros(len(hashes), dtype=bool)
    follows[at] = True
    for k in range(2, longest):
        on = follows[at + k - 1]
        at = at[on]
        prefixes = extended(prefixes[on], hashes[at + k])
        yield at, counters_of(prefixes, lang, len(frequent))


def parsed_texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Language and parsed text of a batch's rows, several texts at a time; long ones cut between pieces."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(*(c.slice(start, ROWS_AT_ONCE).to_pylist() for c in batch.columns)):
            by_lang.setdefault(lang, []).append(text or b"")
        for lang, texts in by_lang.items():
            whole = b"\n".join([*texts, b""]).translate(PARSED)
            begin = 0
            while begin < len(whole):
                end = whole.rfind(BREAK, begin, begin + PARSED_BYTES) + 1 or whole.find(BREAK, begin) + 1
                yield lang, whole[begin:end]
                begin = end


def count_prefixes(texts: DataFrame, least: int, counters: int, longest: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which counters of prefixes reach ``least``, and the totals of ranges of counters.

    Counts words and pairs; given which of these are ``frequent``, counts the longer prefixes that
    consist of them. Tasks send their counters in parts, each of which is added up in one
    place. The driver receives one bit for each counter and one total for each range.
    """
    size = counters // PARTS
    width = max(1, size // 256)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, known = Words(), np.zeros(counters, dtype=np.uint32), shared.value
        for b in batches:
            for lang, text in parsed_texts(b):
                solid, linked = words.solid(text)
                hashes = words.hashes(solid)[2]
                if known is None:
                    np.add.at(seen, counters_of(hashes, lang, counters), 1)
                    at = np.flatnonzero(linked)
                    np.add.at(seen, counters_of(extended(hashes[at], hashes[at + 1]), lang, counters), 1)
                else:
                    for _, found in islice(chains(hashes, linked, lang, known, longest), 2, None):
                        np.add.at(seen, found, 1)
        for part in range(PARTS):
            own = seen[part * size:(part + 1) * size]
            at = np.flatnonzero(own).astype(np.uint32)
            if len(at):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "at": [at.tobytes()], "seen": [own[at].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, None

        def summed() -> pa.RecordBatch:
            sums = total.reshape(-1, width).sum(axis=1)
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "frequent": [np.packbits(total >= least).tobytes()], "sums": [sums.tobytes()]})

        for b in batches:
            for own, at, seen in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                if own != part:
                    if part is not None:
                        yield summed()
                    part, total = own, np.zeros(size, dtype=np.int64)
                total[np.frombuffer(at.as_buffer(), dtype=np.uint32)] += np.frombuffer(seen.as_buffer(), dtype=np.uint32)
        if part is not None:
            yield summed()

    sent = texts.mapInArrow(count, "part int, at binary, seen binary").repartition("part").sortWithinPartitions("part")
    reached, sums = np.zeros((PARTS, size), dtype=bool), np.zeros((PARTS, size // width), dtype=np.int64)
    for row in sent.mapInArrow(add, "part int, frequent binary, sums binary").collect():
        reached[row.part] = np.unpackbits(np.frombuffer(row.frequent, dtype=np.uint8), count=size)
        sums[row.part] = np.frombuffer(row.sums, dtype=np.int64)
    return reached.ravel(), sums.ravel()


def grouped(sums: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring ranges share a group up to the budget; a larger range gets several groups."""
    group, split = np.zeros(len(sums), dtype=np.int32), np.ones(len(sums), dtype=np.int32)
    now, held = 0, 0
    for k, total in enumerate(sums.tolist()):
        if held and held + total > budget:
            now, held = now + 1, 0
        group[k], split[k] = now, max(1, -(-total // budget))
        now, held = now + int(split[k]) - 1, held + total
    return group, split


def frequent_suffixes(texts: DataFrame, prefixes: Prefixes, longest: int) -> DataFrame:
    """``group``, ``lang``, ``suffixes`` and how often each was ``seen``; every word occurrence counts in one suffix.

    A suffix ends before it is surely rare, so it may be empty. Its words stand between GAP bytes,
    which sort before all others. Equal suffixes of a task are added up, and those of one group
    sent together.
    """
    shared = texts.sparkSession.sparkContext.broadcast(prefixes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        frequent, longer, group, split = shared.value
        counters, width = len(frequent), len(frequent) // len(group)
        held: dict[str, Counter] = {}

        def groups(suffixes: list[bytes], lang: str) -> np.ndarray:
            """By the first two words, and the third where these are too frequent for one group."""
            lengths = np.array([s.count(GAP) + 1 if s else 0 for s in suffixes])
            hashes = words.hashes(np.frombuffer(b"".join(s + b"\0" for s in suffixes if s), dtype=np.uint8))[2]
            hashes = np.append(hashes, np.zeros(3, dtype=np.uint64))
            at = np.cumsum(lengths) - lengths
            first = counters_of(np.where(lengths > 1, extended(hashes[at], hashes[at + 1]), hashes[at]), lang, counters) // width
            third = np.where(lengths > 2, hashes[at + 2], np.uint64(0))
            return np.where(lengths > 0, group[first] + (third % split[first].astype(np.uint64)).astype(np.int32), 0).astype(np.int32)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counted in held.items():
                suffixes, seen = list(counted), np.fromiter(counted.values(), dtype=np.int64, count=len(counted))
                own = groups(suffixes, lang)
                order = np.argsort(own, kind="stable")
                edges = np.flatnonzero(np.diff(own[order], prepend=-1, append=-1))
                for start, end in zip(edges.tolist(), edges[1:].tolist()):
                    some = order[start:end]
                    leaves = JOINT.join([suffixes[i] for i in some.tolist()])
                    yield pa.RecordBatch.from_pydict({"group": pa.array(own[some[:1]]), "lang": [lang], "suffixes": [leaves], "seen": [seen[some].tobytes()]})
            held.clear()

        for b in batches:
            for lang, text in parsed_texts(b):
                solid, linked = words.solid(text)
                starts, ends, hashes = words.hashes(solid)
                length = np.zeros(len(starts), dtype=np.int64)
                for k, (at, found) in enumerate(chains(hashes, linked, lang, frequent, longest)):
                    length[at[(longer if k > 1 else frequent)[found] & (length[at] == k)]] = k + 1
                counted = held.setdefault(lang, Counter())
                at = np.flatnonzero(length)
                raw = solid.tobytes()
                counted.update([raw[a:z] for a, z in zip(starts[at].tolist(), ends[at + length[at] - 1].tolist())])
                counted[b""] += len(length) - len(at)
            if sum(map(len, held.values())) > HELD_SUFFIXES:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(run, "group int, lang string, suffixes binary, seen binary")


def phrase_counts(docs: DataFrame, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT, counters: int = COUNTERS,
                  budget: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang``, ``phrase`` and ``seen`` of every phrase of up to ``longest`` words with ``seen >= least``.

    The empty phrase, the root of the tree, has the number of all words. Groups share no
    phrase of three or more words, so their counts are final; those of shorter ones are added up.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = docs.select(lang, F.col("text").cast("binary").alias("text"))
    frequent, sums = count_prefixes(texts, least, counters, longest)
    longer, _ = count_prefixes(texts, least, counters, longest, frequent)
    suffixes = frequent_suffixes(texts, Prefixes(frequent, longer, *grouped(sums, budget)), longest)

    def nodes_of(lang: str, leaves: dict[bytes, int]) -> pa.RecordBatch:
        """The nodes of a group's subtree: sorted leaves are added up, and on leaving a node its total goes to the one above."""
        path, totals, found = [], [0], []

        def close(depth: int) -> None:
            while len(path) > depth:
                total = totals.pop()
                if total >= least or len(path) < 3:
                    found.append((GAP_BYTE.join(path), total))
                totals[-1] += total
                path.pop()

        for suffix in sorted(leaves):
            words = suffix.split(GAP_BYTE) if suffix else []
            shared = 0
            for a, z in zip(path, words):
                if a != z:
                    break
                shared += 1
            close(shared)
            path += words[shared:]
            totals += [0] * (len(words) - shared)
            totals[-1] += leaves[suffix]
        close(0)
        phrases, seen = zip(*found, (b"", totals[0]))
        readable = pa.array([p.translate(READABLE) for p in phrases], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "phrase": readable, "seen": pa.array(seen, pa.int64())})

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, leaves = None, {}
        for b in batches:
            for group, lang, suffixes, seen in zip(*(c.to_pylist() for c in b.columns)):
                if (group, lang) != tree:
                    if tree:
                        yield nodes_of(tree[1], leaves)
                    tree, leaves = (group, lang), {}
                for suffix, n in zip(suffixes.split(JOINT), np.frombuffer(seen, dtype=np.int64).tolist()):
                    leaves[suffix] = leaves.get(suffix, 0) + n
        if tree:
            yield nodes_of(tree[1], leaves)

    dealt = suffixes.repartition("group").sortWithinPartitions("group", "lang")
    nodes = dealt.mapInArrow(subtrees, "lang string, phrase string, seen bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("seen").alias("seen")).where((F.col("seen") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, top: int = TOP_PHRASES, longest: int = LONGEST_PHRASE, least: int = LEAST_COUNT,
                 counters: int = COUNTERS, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance.

    Reads ``text`` (null: empty) and ``lang`` (null: ``und``). A phrase's ``score`` is a thousand times
    the number of its occurrences ``a``, over that expected if its two parts, seen ``l`` and ``r`` times among ``n``
    words, were independent; of all cuts into two parts the lowest score counts, then the
    shortest first part. Phrases that only occur inside a longer one are left out. ``rank``
    follows the score, then ``a``, then the phrase. An empty table gives no row.
    """
    counts = stored(phrase_counts(docs, longest, least, counters, budget))
    sizes = counts.where("phrase = ''").select("lang", F.col("seen").alias("n"))
    phrases = counts.where("phrase <> ''")
    words = F.split("phrase", " ")
    several = phrases.select("lang", "phrase", F.col("seen").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")
    cuts = several.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, longest), " ").alias("rest"))
    parts = cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("seen").alias("l")), ["lang", "first"]).join(
        phrases.select("lang", F.col("phrase").alias("rest"), F.col("seen").alias("r")), ["lang", "rest"])
    score = F.expr("1000 * cast(a AS decimal(19)) * cast(n AS decimal(19)) div (cast(l AS decimal(19)) * cast(r AS decimal(19)))")
    scored = parts.join(sizes, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    # Of all longer phrases around a phrase, those with one more word are seen most often.
    inner = F.explode(F.array(F.slice("words", 1, F.col("size") - 1), F.slice("words", 2, F.col("size") - 1)))
    within = several.where("size > 2").select("lang", F.col("a"), inner.alias("inner")).select("lang", "a", F.array_join("inner", " ").alias("phrase"))
    own = best.join(within, ["lang", "phrase", "a"], "left_anti")
    order = [F.col("best.score").desc(), F.col("a").desc(), "phrase"]
    # Ranked in salted shares of a language first, so no task sorts all phrases of a large one.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = own.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of every language in the documents."""
    return collocations(read_documents(spark, tables_dir, "lang", "text"))
