"""What recordings are about: chapters within each, and topics over all of them."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnscribe.functions.text import CONFIDENCE_THRESHOLD, term
from turnscribe.operators.scan import running_sums
from turnscribe.operators.transcript import keep_confident
from turnscribe.operators.words import ordered_words
from turnscribe.plans.transcripts import WORDS_CTE, WS
from turnscribe.session import stored
from turnscribe.sources.tables import read_table


def spoken_terms(spark: SparkSession, tables_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Confident words with their ``term``, partitioned like ordered words; words without a term are left out."""
    words = keep_confident(ordered_words(read_table(spark, tables_dir, "recognized_words")), threshold)
    return words.select("recording_id", "word_idx", "block", term("word").alias("term")).filter(F.col("term") != "")


def recording_chapters(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Chapters of every recording: a new one starts where the talk has little in common with what was said just before.

    Neighbouring blocks of ``size`` terms are compared by the cosine of their terms, rare terms counting
    more. A chapter starts where it is more than a standard deviation below the recording's mean.
    """
    spoken = running_sums(spoken_terms(spark, tables_dir), "recording_id", "word_idx", "block", ["term"], {"n": lambda prev, cur: F.lit(1)})
    spoken = stored(spoken.select("recording_id", "word_idx", "term", F.expr(f"(n - 1) div {int(size)}").alias("i")))
    counts = stored(spoken.groupBy("recording_id", "i", "term").agg(F.count(F.lit(1)).alias("n")))
    used = counts.select("recording_id", "term").distinct()
    n_recordings = used.select("recording_id").distinct().count()
    factors = stored(used.groupBy("term").agg(F.ln(F.lit(n_recordings) / F.count(F.lit(1))).alias("factor")))
    weighed = stored(counts.join(factors, "term").withColumn("weight", F.col("n") * F.col("factor")))
    lengths = stored(weighed.groupBy("recording_id", "i").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")))
    earlier = weighed.select("recording_id", "term", (F.col("i") + 1).alias("i"), F.col("weight").alias("before"))
    shared = weighed.join(earlier, ["recording_id", "i", "term"]).groupBy("recording_id", "i").agg(F.sum(F.col("weight") * F.col("before")).alias("dot"))
    previous = lengths.select("recording_id", (F.col("i") + 1).alias("i"), F.col("length").alias("length_before"))
    likeness = F.coalesce(F.try_divide("dot", F.col("length") * F.col("length_before")), F.lit(0.0))
    compared = stored(lengths.join(previous, ["recording_id", "i"], "left").join(shared, ["recording_id", "i"], "left")
                      .withColumn("s", F.when(F.col("i") > 0, likeness)))
    usual = compared.groupBy("recording_id").agg((F.avg("s") - F.stddev_pop("s")).alias("least"))
    starts = compared.join(usual, "recording_id").select(
        "recording_id", "i", F.shiftright("i", 12).alias("_b"), ((F.col("i") == 0) | (F.col("s") < F.col("least") - 1e-9)).alias("opens"))
    chapters = running_sums(stored(starts), "recording_id", "i", "_b", ["opens"], {"chapter": lambda prev, cur: F.when(cur["opens"], 1).otherwise(0)})
    chapters = stored(chapters.select("recording_id", "i", (F.col("chapter") - 1).alias("chapter_idx")))

    key = ["recording_id", "chapter_idx"]
    terms = weighed.join(chapters, ["recording_id", "i"]).groupBy(*key, "term").agg((F.sum("n") * F.first("factor")).alias("weight")).filter("weight > 0")
    best = Window.partitionBy(*key).orderBy(F.round(F.ln("weight"), 9).desc(), "term")
    leading = terms.withColumn("rank", F.row_number().over(best)).filter("rank <= 5").groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda t: t["term"]).alias("key_terms"))
    times = read_table(spark, tables_dir, "word_timings", ["recording_id", "word_idx", "start_ms"]).filter("start_ms IS NOT NULL")
    times = times.groupBy("recording_id", "word_idx").agg(F.min("start_ms").alias("start_ms"))
    blocks = spoken.join(times, ["recording_id", "word_idx"], "left").groupBy("recording_id", "i").agg(
        F.min("word_idx").alias("first"), F.count(F.lit(1)).alias("n"), F.min("start_ms").alias("start_ms"))
    out = blocks.join(chapters, ["recording_id", "i"]).groupBy(*key).agg(
        F.min("first").alias("first_word_idx"), F.sum("n").alias("n_terms"), F.min("start_ms").alias("start_ms"))
    none = F.array().cast("array<string>")
    return out.join(leading, key, "left").withColumn("key_terms", F.coalesce("key_terms", none))


def recording_topics(spark: SparkSession, tables_dir: str, topics: int = 10, vocabulary: int = 10_000, seed: int = 1) -> DataFrame:
    """The leading topic of every recording with its share, and the terms that mark the topic.

    Topics are learned by latent Dirichlet allocation from the ``vocabulary`` terms that most recordings
    use but not more than half of them, so a recording is one short vector however long it is.
    """
    counts = stored(spoken_terms(spark, tables_dir).groupBy("recording_id", "term").agg(F.count(F.lit(1)).alias("n")))
    n_recordings = counts.select("recording_id").distinct().count()
    using = counts.groupBy("term").agg(F.count(F.lit(1)).alias("using")).filter(F.col("using") <= max(1, n_recordings / 2))
    terms = [r.term for r in using.orderBy(F.desc("using"), "term").limit(vocabulary).collect()]
    numbered = spark.createDataFrame(list(enumerate(terms)), "number int, term string")

    @F.udf(VectorUDT())
    def vector(cells):
        return Vectors.sparse(max(1, len(terms)), sorted((c["number"], float(c["n"])) for c in cells))

    known = counts.join(F.broadcast(numbered), "term")
    cells = counts.select("recording_id").distinct().join(known.groupBy("recording_id").agg(F.collect_list(F.struct("number", "n")).alias("c")), "recording_id", "left")
    recordings = stored(cells.select("recording_id", vector(F.coalesce("c", F.array().cast("array<struct<number:int,n:bigint>>"))).alias("features")))
    schema = "recording_id string, topic int, share double, topic_terms array<string>"
    if not terms:
        return recordings.select("recording_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("share"),
                                 F.array().cast("array<string>").alias("topic_terms"))
    model = LDA(k=topics, seed=seed, maxIter=20).fit(recordings)
    marks = [(r.topic, [terms[k] for k in r.termIndices]) for r in model.describeTopics(5).collect()]

    @F.udf("struct<topic: int, share: double>")
    def leading(shares):
        best = int(shares.toArray().argmax()) if shares is not None and shares.toArray().sum() > 0 else None
        return best, None if best is None else float(shares[best])

    placed = model.transform(recordings).select("recording_id", leading("topicDistribution").alias("t")).select("recording_id", "t.*")
    return placed.join(F.broadcast(spark.createDataFrame(marks, "topic int, topic_terms array<string>")), "topic", "left").select(*[c.split()[0] for c in schema.split(", ")])


# ---------------------------------------------------------------------------
# DuckDB statement of the same result, over views named after the tables.

RECORDING_CHAPTERS_SQL = f"""WITH {WORDS_CTE},
terms AS (SELECT recording_id, word_idx, lower(replace(trim(word, '{WS}'), '?', '')) AS term FROM words WHERE confidence >= 0.8),
spoken AS (SELECT *, (row_number() OVER (PARTITION BY recording_id ORDER BY word_idx) - 1) // 100 AS i FROM terms WHERE term <> ''),
factors AS (SELECT term, ln((SELECT count(DISTINCT recording_id) FROM spoken) / count(DISTINCT recording_id)) AS factor FROM spoken GROUP BY term),
weighed AS (SELECT recording_id, i, term, count(*) AS n, count(*) * any_value(factor) AS weight FROM spoken JOIN factors USING (term) GROUP BY ALL),
lengths AS (SELECT recording_id, i, sqrt(sum(weight * weight)) AS length FROM weighed GROUP BY ALL),
dots AS (SELECT b.recording_id, b.i, sum(a.weight * b.weight) AS dot FROM weighed a JOIN weighed b
         ON a.recording_id = b.recording_id AND a.term = b.term AND b.i = a.i + 1 GROUP BY ALL),
compared AS (SELECT b.recording_id, b.i, CASE WHEN b.i > 0 THEN coalesce(dot / nullif(a.length * b.length, 0), 0) END AS s
             FROM lengths b LEFT JOIN lengths a ON a.recording_id = b.recording_id AND b.i = a.i + 1
             LEFT JOIN dots ON dots.recording_id = b.recording_id AND dots.i = b.i),
usual AS (SELECT recording_id, avg(s) - stddev_pop(s) AS least FROM compared GROUP BY 1),
chapters AS (SELECT recording_id, i, sum((i = 0 OR s < least - 1e-9)::INT) OVER (PARTITION BY recording_id ORDER BY i) - 1 AS chapter_idx
             FROM compared JOIN usual USING (recording_id)),
times AS (SELECT recording_id, word_idx, min(start_ms) AS start_ms FROM word_timings GROUP BY ALL),
sizes AS (SELECT recording_id, chapter_idx, min(word_idx) AS first_word_idx, count(*) AS n_terms, min(start_ms) AS start_ms
          FROM spoken JOIN chapters USING (recording_id, i) LEFT JOIN times USING (recording_id, word_idx) GROUP BY ALL),
ranked AS (SELECT recording_id, chapter_idx, term, count(*) * any_value(factor) AS weight
           FROM spoken JOIN chapters USING (recording_id, i) JOIN factors USING (term) GROUP BY ALL HAVING weight > 0),
marks AS (SELECT recording_id, chapter_idx, list(term ORDER BY round(ln(weight), 9) DESC, term)[:5] AS key_terms FROM ranked GROUP BY ALL)
SELECT recording_id, CAST(chapter_idx AS BIGINT) AS chapter_idx, first_word_idx, n_terms, start_ms, coalesce(key_terms, []) AS key_terms
FROM sizes LEFT JOIN marks USING (recording_id, chapter_idx)"""
