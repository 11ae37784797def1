"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into one vector by
multiplying its letters' vectors, each rotated by its place, and the vector of its page: that of
its script, so that texts in different scripts have nothing in common, or that of a letter beyond a
to z, so that languages differ by their accents alone. Ideographs and syllables say as much
as a trigram of letters and each count as one. A text is the sum of its vectors. A language's
prototype is the sum over all its training documents, and a text belongs to the language
whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.llm.texts import free_name, per_document, read_documents

DIMENSIONS = 1024

# A document's trigram counts are scaled to this sum; whole numbers add up alike in any order.
DOCUMENT_WEIGHT = 1 << 20
SEED = 5
UNDETERMINED = "und"

# Letter classes of a page: 0 is everything that is no letter. In Latin 1 to 26 are a to z, and every
# other letter has a page of its own besides one of the remaining classes; other scripts use all
# classes, by code point.
CLASSES = 32
OTHER = CLASSES - 27

# A code is the number of a page (that of a to z is 0) and a place on its page: a trigram's three
# classes, or the low bits of a sign that counts by itself. WHOLE marks such signs.
PAGE = CLASSES**3
WHOLE = 1 << 30
WHOLE_SIGNS = re.compile("IDEOGRAPH|SYLLAB|HIRAGANA|KATAKANA")

# Pages of counts that a task holds before it passes them on.
HELD_PAGES = 64

# Codes whose vectors are made at a time, so that a long text takes no more memory than a short one.
CODES_AT_ONCE = 512

# The likeness that a long text must have to be in a learned language, and the number of trigrams
# at which half of it is asked for.
LEAST_LIKENESS = 0.2
HALF_TRIGRAMS = 20


def letter_codes() -> tuple[np.ndarray, int]:
    """Page and class of every code point, upper and lower case alike, and the number of pages."""
    table, scripts = np.zeros(0x110000, dtype=np.int32), {"LATIN": 0}
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            name = unicodedata.name(chr(low), "OTHER")
            script = re.split("[ -]", name)[0]
            if script == "LATIN" and not 97 <= low <= 122:
                script = chr(low)
            script = scripts.setdefault(script, len(scripts))
            if WHOLE_SIGNS.search(name):
                place = WHOLE + low % PAGE
            elif not script:
                place = low - 96
            else:
                place = 27 + low % OTHER if name.startswith("LATIN") else 1 + low % (CLASSES - 1)
            table[point] = script * PAGE + place
    return table, len(scripts)


def pages(codes: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Every script among ``codes`` and which of them are its own."""
    script = codes // PAGE
    return [(s, script == s) for s in np.unique(script).tolist()]


class LetterSpace:
    """Codes of texts and their hypervectors, the same in every process."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = SEED):
        self.dimensions, self.seed = dimensions, seed
        self.letters, self.scripts = letter_codes()
        self._vectors = None

    def __getstate__(self):
        return {**self.__dict__, "_vectors": None}

    @property
    def vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """One row per place on a page and one per script, made once in each process."""
        if self._vectors is None:
            pick, signs = np.random.default_rng(self.seed), np.array([-1, 1], dtype=np.int8)
            letters, scripts = (pick.choice(signs, (n, self.dimensions)) for n in (CLASSES, self.scripts))
            first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
            self._vectors = (first[:, None, None] * second[None, :, None] * letters[None, None]).reshape(-1, self.dimensions), scripts
        return self._vectors

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The codes in a text and how often each occurs; runs of other characters count as one gap.

        A trigram over two scripts belongs to the one with the higher number.
        """
        points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        c = self.letters[points].astype(np.int64)
        highest = c.max()
        whole = c[:0]
        if highest >= WHOLE:
            whole = c[c >= WHOLE] - WHOLE
            c[c >= WHOLE] = 0
        c = c[np.append(True, (c[1:] != 0) | (c[:-1] != 0))]
        place = c % PAGE
        codes = (place[:-2] * CLASSES + place[1:-1]) * CLASSES + place[2:]
        if highest < PAGE:
            counts = np.bincount(codes, minlength=PAGE)
            codes = np.flatnonzero(counts)
            return codes, counts[codes]
        codes += np.maximum(np.maximum(c[:-2], c[1:-1]), c[2:]) // PAGE * PAGE
        return np.unique(np.append(codes, whole), return_counts=True)

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the codes' vectors, each as often as counted."""
        places, scripts = self.vectors
        out = np.zeros(self.dimensions, dtype=np.float32)
        for start in range(0, len(codes), CODES_AT_ONCE):
            some = codes[start:start + CODES_AT_ONCE]
            bound = places[some % PAGE] * scripts[some // PAGE]
            out += counts[start:start + CODES_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
        return out


class LanguageModel:
    """Prototypes of the learned languages; called with a text it gives language and cosine."""

    def __init__(self, space: LetterSpace, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.space, self.languages = space, sorted(counts)
        rows = [space.bundle(*counts[name]) for name in self.languages]
        self.prototypes = np.stack([r / max(np.linalg.norm(r), 1e-9) for r in rows]) if rows else None

    def __call__(self, text: str) -> tuple[str, float]:
        return self.judge(*self.space.count(text))

    def knows(self, text: str, least: float = LEAST_LIKENESS) -> bool:
        """Whether a text is in a learned language.

        The cosine with one's own language grows with the number of trigrams, and any cosine is off
        by about one over the root of the dimensions; a text is rejected when it falls short of both.
        """
        codes, counts = self.space.count(text)
        language, cosine = self.judge(codes, counts)
        trigrams = int(counts.sum())
        expected = least * trigrams / (trigrams + HALF_TRIGRAMS)
        return language != UNDETERMINED and cosine >= expected - self.space.dimensions**-0.5

    def judge(self, codes: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if self.prototypes is None or not len(codes):
            return UNDETERMINED, 0.0
        vector = self.space.bundle(codes, counts)
        cosines = self.prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def learn_languages(labelled: DataFrame, dimensions: int = DIMENSIONS, seed: int = SEED) -> LanguageModel:
    """A model from all rows of ``text`` and ``lang`` that have a ``lang``.

    Every document has the same weight, however long it is. Tasks add up counts per
    language; the driver gets one count per language and code, however many
    documents there are.
    """
    space = LetterSpace(dimensions, seed)
    shared = labelled.sparkSession.sparkContext.broadcast(space)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, script), counts in totals.items():
                places = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(places), pa.string()), pa.array(script * PAGE + places), pa.array(counts[places])],
                    names=["lang", "code", "n"])
            totals.clear()

        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                codes, counts = shared.value.count(text.as_py() or "")
                counts = counts * DOCUMENT_WEIGHT // max(counts.sum(), 1)
                for script, own in pages(codes):
                    if (lang, script) not in totals:
                        totals[lang, script] = np.zeros(PAGE, dtype=np.int64)
                    totals[lang, script][codes[own] % PAGE] += counts[own]
                if len(totals) > HELD_PAGES:
                    yield from summed()
        yield from summed()

    counted = labelled.select("lang", "text").where("lang IS NOT NULL").mapInArrow(run, "lang string, code bigint, n bigint")
    found = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    found = found.sort_values("code")
    counts = {lang: (rows["code"].to_numpy(), rows["n"].to_numpy()) for lang, rows in found.groupby("lang")}
    return LanguageModel(space, counts)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str], language: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """The ``keep`` columns, the predicted language and its cosine, for every row.

    Only ``text`` is read. A text that is null or has no letter gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_document(docs, keep, lambda: shared.value, {language: pa.string(), score: pa.float64()})


def in_learned_language(docs: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` is labelled with.

    Rejects texts without letters and texts unlike every learned language, short and long ones by
    the same rule (see ``LanguageModel.knows``). The columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))
    known = free_name(docs, "known_language")

    def make():
        return lambda text: (shared.value.knows(text, least),)

    return per_document(docs, docs.columns, make, {known: pa.bool_()}).where(F.col(known)).select(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four documents.

    Documents whose checksum modulo 4 is 2 are held out of the learning, to measure it.
    """
    docs = read_documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = predict_languages(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
