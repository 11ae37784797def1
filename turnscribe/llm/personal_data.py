"""Spans of personal data from voting labelers, weighed without labelled data.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers; these
spans always stand. Wider patterns propose further spans (credentials, numbers written
without the international prefix, identity numbers). Labelers of three kinds vote on every
span: its form, lists of known words, and the words before it. Expectation-maximisation
estimates from all votes in the corpus how reliable each labeler is. A classifier then learns the
resulting probabilities from the spans themselves, their characters and the words around them, and
decides which proposed spans are added; so it also knows signs that no labeler looks for.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscribe.llm.texts import free_name, per_document, read_documents
from turnscribe.session import stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "identity", "secret")

EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOCAL_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3}[ .-][0-9]{3,4}(?![\w-])")
IDENTITY = re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
SECRET = re.compile(r"(?<![A-Za-z0-9_])([A-Za-z][A-Za-z_-]{1,30}) ?[=:] ?[\"']?([A-Za-z0-9+/_-]{8,})")

# Names under which credentials are written, and words that announce contact or identity data.
SECRET_NAMES = {"password", "passwd", "pwd", "token", "secret", "apikey", "api_key", "api-key", "access_key", "auth", "authorization", "key"}

# What stands between such a name and its value, and the whole value: to its closing quote, or
# without quotes to the next white space, less the punctuation of the sentence around it.
ASSIGNED = r"[\"']? ?[=:] ?(?:(?:bearer|basic|token|digest) +)?"
NAMED_SECRET = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(sorted(SECRET_NAMES))}){ASSIGNED}"
    r"""(?:"(?P<double>[^"\n]{8,})"|'(?P<single>[^'\n]{8,})'|(?P<bare>[^\s"']\S{6,}[^\s.,;"'])|["'](?P<open>[^\s"']{8,}))""", re.I)
SECRET_NAME = re.compile(rf"([a-z_-]+){ASSIGNED}[\"']?$")
CUES = {
    "local_phone": ("phone", "tel", "call", "mobile", "fax", "cell", "contact"),
    "identity": ("ssn", "social", "identity", "passport", "insurance"),
    "secret": ("login", "user", "account", "credential", "bearer"),
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "pay", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "contact"),
}
CONTEXT = 40

# Votes: 0 abstains, 1 says no, 2 says yes.
ABSTAIN, NO, YES = 0, 1, 2
LABELERS = ("form", "gazetteer", "context", "spread")


# Hashed traits of a span, and the most proposed spans that the classifier learns from.
TRAITS = 512
TRAINING_SPANS = 5_000


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    votes: tuple[int, ...] = ()
    traits: tuple[int, ...] = ()

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def luhn(digits: str) -> bool:
    """Whether the card number's check digit is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each @: the name reaches back as far as its characters do."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and EMAIL_NAME.match(text, start - 1):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            out.append((start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return out


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns in order of start and kind. A match that fails its check is dropped."""
    found = [Span("email", *s) for s in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def proposed_spans(text: str, taken: list[Span]) -> list[Span]:
    """Spans of the wider patterns that touch no span in ``taken`` and not each other.

    A credential may reach over spans in ``taken``, so that what is around them is found too.
    """
    wide = [("identity", m.span()) for m in IDENTITY.finditer(text)] + [("local_phone", m.span()) for m in LOCAL_PHONE.finditer(text)]
    if "=" in text or ":" in text:
        wide += [("secret", m.span(2)) for m in SECRET.finditer(text)]
        wide += [("secret", m.span(m.lastgroup)) for m in NAMED_SECRET.finditer(text)]
    if not wide:
        return []
    fixed, k, end, out = taken, 0, 0, []
    for kind, (a, b) in sorted(wide, key=lambda w: (w[1][0], -w[1][1], w[0])):
        while k < len(fixed) and fixed[k].end <= a:
            k += 1
        free = k == len(fixed) or fixed[k].start >= b
        if a >= end and (free or kind == "secret" and not (fixed[k].start <= a and b <= fixed[k].end)):
            out.append(Span(kind, a, b))
            end = b
    return out


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What each labeler says about a span."""
    body, before = text[span.start:span.end], text[max(0, span.start - CONTEXT):span.start].lower()
    digits = digits_of(body)
    share = len(digits) / len(body)
    if span.kind == "secret":
        mixed = digits and re.search("[a-z]", body) and re.search("[A-Z]", body)
        form = YES if (0.15 < share < 0.95 or mixed) and len(body) >= 12 else NO
        name = SECRET_NAME.search(before)
        listed = YES if name and name[1] in SECRET_NAMES else NO
    else:
        form = YES if len(set(digits)) > 3 or span.kind == "email" else NO
        listed = NO if re.search(r"(version|release|isbn|no\.|art\.) ?$", before) else ABSTAIN
    context = YES if any(cue in before for cue in CUES[span.kind]) else ABSTAIN
    spread = YES if len(set(body)) >= 7 else NO
    return form, listed, context, spread


def traits(text: str, span: Span) -> tuple[int, ...]:
    """Hashed signs of a span: the shape of its characters, their pairs, its length, and the words on both sides."""
    body = text[span.start:span.end]
    before, after = text[max(0, span.start - CONTEXT):span.start], text[span.end:span.end + CONTEXT]
    kinds = re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", body)))
    near = [*(f"before {w}" for w in re.findall(r"[^\W\d]+", before.lower())[-2:]), *(f"after {w}" for w in re.findall(r"[^\W\d]+", after.lower())[:1])]
    shape = re.sub(r"(.)\1+", r"\1", kinds)[:12]
    signs = [span.kind, f"shape {shape}", f"length {len(body).bit_length()}", *near, *{f"pair {a}{b}" for a, b in zip(kinds, kinds[1:])}]
    return tuple(sorted({zlib.crc32(sign.encode("utf-8", "surrogatepass")) % TRAITS for sign in signs}))


def found_spans(text: str) -> list[Span]:
    """Strict and proposed spans of a text with the labelers' votes, in order of start and kind; the latter with traits."""
    base = base_spans(text)
    every = [Span(s.kind, s.start, s.end, votes(text, s)) for s in base]
    every += [Span(s.kind, s.start, s.end, votes(text, s), traits(text, s)) for s in proposed_spans(text, base)]
    return sorted(every, key=lambda s: (s.start, KINDS.index(s.kind)))


@dataclass
class SpanClassifier:
    """Whether a proposed span is personal data, by the weights of its traits; the first weight is the same for all."""

    weights: np.ndarray

    def accepts(self, span: Span) -> bool:
        return span.kind in BASE_KINDS or float(self.weights[0] + self.weights[[1 + t for t in span.traits]].sum()) >= 0


def reliabilities(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: P(personal) per pattern and P(vote | class).

    Labelers are taken as independent given the class. The start is the majority of the
    votes, which also fixes which class is which.
    """
    balance = (patterns == YES).sum(axis=1) - (patterns == NO).sum(axis=1)
    belief = 1 / (1 + np.exp(-1.5 * balance))
    table = np.zeros((2, patterns.shape[1], 3))
    for _ in range(steps):
        for c, weight in enumerate((counts * (1 - belief), counts * belief)):
            for k in range(patterns.shape[1]):
                seen = np.bincount(patterns[:, k], weight, 3) + 0.5
                table[c, k] = seen / seen.sum()
        prior = (counts @ belief + 1) / (counts.sum() + 2)
        score = np.log(prior / (1 - prior)) + sum(np.log(table[1, k, patterns[:, k]] / table[0, k, patterns[:, k]]) for k in range(patterns.shape[1]))
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return belief, table


def train_classifier(patterns: list[tuple[tuple[int, ...], int]], spans: list[Span], penalty: float = 0.1) -> SpanClassifier:
    """Logistic regression of the estimated probabilities of ``spans`` on their traits.

    ``patterns`` are the votes given in the whole corpus with their occurrences, from which the
    labelers' reliabilities are estimated. Without spans nothing is accepted.
    """
    at = np.zeros(1 + TRAITS)
    if not spans:
        at[0] = -1
        return SpanClassifier(at)
    belief, _ = reliabilities(np.array([v for v, _ in patterns]), np.array([n for _, n in patterns], dtype=float))
    known = {v: p for (v, _), p in zip(patterns, belief.tolist())}
    target = np.array([known[s.votes] for s in spans])
    x = np.zeros((len(spans), len(at)))
    x[:, 0] = 1
    for row, s in zip(x, spans):
        row[[1 + t for t in s.traits]] = 1
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(at)), x.T @ (target - p) - penalty * at)
        at += step
        if np.abs(step).max() < 1e-6:
            break
    return SpanClassifier(at)


def label_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``found``: every span as kind:start:end:votes:traits."""
    def make():
        return lambda text: ([f"{s}:{''.join(map(str, s.votes))}:{'.'.join(map(str, s.traits))}" for s in found_spans(text)],)

    return per_document(docs, keep, make, {"found": pa.list_(pa.string())})


def learn_spans(labelled: DataFrame, most: int = TRAINING_SPANS) -> SpanClassifier:
    """A classifier from the votes on all spans and the traits of ``most`` proposed ones at most, the same each time.

    The driver gets one count per vote pattern and the chosen spans.
    """
    spans = labelled.select(F.explode("found").alias("span"))
    counted = spans.groupBy(F.split("span", ":")[3].alias("votes")).count().collect()
    patterns = sorted((tuple(map(int, r[0])), r[1]) for r in counted)
    proposed = spans.where(~F.substring_index("span", ":", 1).isin(*BASE_KINDS)).orderBy(F.xxhash64("span"), "span").limit(most)
    return train_classifier(patterns, [parse_span(r.span) for r in proposed.collect()])


def parse_span(text: str) -> Span:
    kind, start, end, given, signs = text.split(":")
    return Span(kind, int(start), int(end), tuple(map(int, given)), tuple(map(int, signs.split("."))) if signs else ())


def describe_spans(labelled: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Per row of ``doc_id`` and ``found``: counts per strict kind, digest of those spans, and all spans."""
    shared = labelled.sparkSession.sparkContext.broadcast(classifier)
    counts = {f"n_{kind}": pa.int64() for kind in BASE_KINDS}

    def make():
        def one(found) -> tuple:
            spans = [parse_span(s) for s in found]
            base = [s for s in spans if s.kind in BASE_KINDS]
            digest = hashlib.sha256(",".join(map(str, base)).encode()).hexdigest()
            every = ",".join(str(s) for s in spans if shared.value.accepts(s))
            return *(sum(s.kind == k for s in base) for k in BASE_KINDS), digest, every

        return one

    return per_document(labelled, ["doc_id"], make, {**counts, "base_sha256": pa.string(), "spans": pa.string()}, ("found",))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping ones by the first's."""
    out, end = [], 0
    for s in spans:
        if s.start >= end:
            out += [text[end:s.start], f"<{s.kind}>"]
        end = max(end, s.end)
    return "".join([*out, text[end:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` (if present) counted anew.

    Every row and all other columns stay; a null text stays null.
    """
    classifier = learn_spans(stored(label_documents(docs, [])))
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    clean = free_name(docs, "masked_text")

    def make():
        return lambda text: (mask(text, [s for s in found_spans(text) if shared.value.accepts(s)]),)

    masked = per_document(docs, docs.columns, make, {clean: pa.string()})
    text = F.when(F.col("text").isNotNull(), F.col(clean))
    changed = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return masked.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans, and all spans."""
    labelled = stored(label_documents(read_documents(spark, tables_dir, "doc_id", "text"), ["doc_id"]))
    return describe_spans(labelled, learn_spans(labelled))
