"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers.
The field scores whole candidate spans: runs of words with digits or an @ are cut into
segments, each an entity or not, and the best cut is found by dynamic programming over
segments of bounded length. It learns from the spans of the patterns and from variants of
them that the patterns miss, such as phone numbers without a plus sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.sampling import training_sample

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6  # words in a segment
CERTAIN = 0.95  # probability from which a span of the field counts

Span = tuple[int, int, str]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number always begins where its digits begin, so the look-behind only saves attempts.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARKED = re.compile(r"[^\s0-9@]*[0-9@]\S*")
_TRIM = "\"'.,;:!?<>[]{}"


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The well-formed spans, by start and then kind."""
    spans: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end, "email"))
        at = text.find("@", max(end, at + 1))
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an @, each word without outer punctuation."""
    held: list[tuple[int, int]] = []
    last = -2
    if "@" not in text and not _DIGIT.search(text):
        return
    for m in _MARKED.finditer(text):
        start, end = m.span()
        if held and start > last + 1:
            yield held
            held = []
        last = end
        while start < end and text[start] in _TRIM:
            start += 1
        while end > start and text[end - 1] in _TRIM:
            end -= 1
        held.append((start, max(start + 1, end)))
    if held:
        yield held


def features(span: str, words: int) -> list[float]:
    """What a whole span looks like."""
    digits = "".join(_DIGIT.findall(span))
    n, parts = len(digits), span.split(".")
    letters = sum(c.isalpha() for c in span)
    local, at, domain = span.partition("@")
    return [
        1.0, float(words), float(bool(at and local and _DOMAIN.fullmatch(domain))), float(bool(at)), float(letters > 0),
        float(len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)),
        float(14 <= n <= 19 and luhn(digits)), float(14 <= n <= 19), float(10 <= n <= 13), float(n < 10), float(n > 19),
        float(span.startswith("+")), float(")" in span and "(" in span), float("-" in span), float(n == len(span)),
        float(letters == 0 and n >= 10 and 3 <= len(re.split(r"[^0-9]+", span.strip("+()"))) <= 6),
    ]


def _cuts(n: int, first: int = 0, last: int | None = None) -> Iterator[tuple[int, int]]:
    """The segments of ``n`` words that begin from word ``first`` to before ``last``."""
    return ((i, j) for i in range(first, n if last is None else min(n, last)) for j in range(i + 1, min(n, i + LONGEST) + 1))


def _segments(text: str, words: list[tuple[int, int]], first: int = 0, last: int | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    cut = list(_cuts(len(words), first, last))
    return cut, np.array([features(text[words[i][0] : words[j - 1][1]], j - i) for i, j in cut])


@dataclass
class SpanField:
    """Weights of every kind, after those of a word outside any entity."""

    weights: np.ndarray

    def _scores(self, cut: list[tuple[int, int]], seen: np.ndarray) -> np.ndarray:
        scores = seen @ self.weights
        scores[[j - i > 1 for i, j in cut], 0] = -np.inf  # words outside stand alone
        return scores

    @staticmethod
    def _sums(n: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of all cuts of the words before each place, and of those after it."""
        whole = np.logaddexp.reduce(scores, axis=1)
        before, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        before[0] = after[n] = 0.0
        for (i, j), s in zip(_cuts(n), whole):
            before[j] = np.logaddexp(before[j], before[i] + s)
        backwards = ((i, j) for i in range(n - 1, -1, -1) for j in range(min(n, i + LONGEST), i, -1))
        for (i, j), s in zip(backwards, whole[::-1]):
            after[i] = np.logaddexp(after[i], after[j] + s)
        return before, after

    def marginals(self, n: int, cut: list[tuple[int, int]], seen: np.ndarray) -> np.ndarray:
        """The probability of every segment with every kind."""
        scores = self._scores(cut, seen)
        before, after = self._sums(n, scores)
        i, j = np.array(cut).T
        return np.exp(scores + (before[i] + after[j] - before[n])[:, None])

    def spans(self, text: str) -> Iterator[Span]:
        """The entities of the best cut of each region that are certain enough."""
        for words in regions(text):
            n = len(words)
            # A table of numbers is one long region: its features are held for 200 words at a time, its scores for all.
            scores = np.concatenate([self._scores(*_segments(text, words, first, first + 200)) for first in range(0, n, 200)])
            best, back = np.full(n + 1, -np.inf), [(0, 0, 0)] * (n + 1)
            best[0] = 0.0
            for k, ((i, j), kind) in enumerate(zip(_cuts(n), scores.argmax(axis=1))):
                if best[i] + scores[k, kind] > best[j]:
                    best[j], back[j] = best[i] + scores[k, kind], (i, k, int(kind))
            sums = None
            j = n
            while j:
                i, k, kind = back[j]
                if kind:
                    before, after = sums = sums or self._sums(n, scores)
                    if np.exp(scores[k, kind] + before[i] + after[j] - before[n]) >= CERTAIN:
                        yield words[i][0], words[j - 1][1], KINDS[kind - 1]
                j = i


def variants(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """A region's text as it is and, for a phone or card number, written in ways that the patterns miss."""
    yield text, spans
    for start, end, kind in spans:
        span = text[start:end]
        other = {"phone": span[1:], "card": re.sub("[ -]", ".", span)}.get(kind, span)
        if kind == "card" and other == span:
            other = ".".join(span[i : i + 4] for i in range(0, len(span), 4))
        if other != span and len(spans) == 1:
            yield text[:start] + other + text[end:], [(start, start + len(other), kind)]


def learn_field(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 6000, rounds: int = 15) -> SpanField:
    """Fit the field to the regions of about ``sample_rows`` documents that hold a digit or an @."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))

    def cut_out(batches):
        for batch in batches:
            found = [text[r[0][0] : r[-1][1]] for text in batch["text"].to_pylist() for r in regions(text) if len(r) <= 12]
            yield pa.RecordBatch.from_pydict({"region": pa.array(found, pa.string())})

    sample = training_sample(rows.withColumn("any", F.lit(True)), "id", "any", sample_rows)
    kept = sample.select("text").mapInArrow(cut_out, "region string").distinct().orderBy(F.xxhash64("region")).limit(3000)
    examples = []
    for text in (r["region"] for r in kept.collect()):
        for own, spans in variants(text, pattern_spans(text)):
            words = next(regions(own), [])
            starts, ends = {w[0]: i for i, w in enumerate(words)}, {w[1]: i + 1 for i, w in enumerate(words)}
            if words and all(s in starts and e in ends and ends[e] - starts[s] <= LONGEST for s, e, _ in spans):
                examples.append((own, words, {(starts[s], ends[e]): KINDS.index(kind) + 1 for s, e, kind in spans}))
    field = SpanField(np.zeros((len(features("", 0)), len(KINDS) + 1)))
    field.weights[0, 1:] = -1.0
    ready = []
    for own, words, entities in examples:
        cut, seen = _segments(own, words)
        inside = {k for i, j in entities for k in range(i, j)}
        truth = np.zeros((len(cut), len(KINDS) + 1))
        for k, (i, j) in enumerate(cut):
            if (i, j) in entities:
                truth[k, entities[i, j]] = 1.0
            elif j - i == 1 and i not in inside:
                truth[k, 0] = 1.0
        ready.append((len(words), cut, seen, truth))
    speed = np.full(field.weights.shape, 1e-6)
    random = np.random.default_rng(3)
    for _ in range(rounds):
        for k in random.permutation(len(ready)):
            n, cut, seen, truth = ready[k]
            slope = seen.T @ (truth - field.marginals(n, cut, seen)) - 1e-4 * field.weights
            speed += slope**2
            field.weights += 0.5 * slope / np.sqrt(speed)
    return field


def _all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those together with the field's."""
    own = pattern_spans(text)
    more = [s for s in field.spans(text) if not any(s[0] < e and b < s[1] for b, e, _ in own)]
    return own, sorted(own + more, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal(docs: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column, ``base`` and ``spans``, arrays of (start, end, kind).

    Positions count code points and ends are exclusive. ``base`` has the spans of the patterns,
    ``spans`` also those of the field that touch none of them. A null text has none. Repeated
    rows stay repeated.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"start": s, "end": e, "kind": k} for s, e, k in spans]

    def find(batches):
        for batch in batches:
            base, every = [], []
            for text in batch["text"].to_pylist():
                own, found = _all_spans(text or "", field)
                base.append(named(own))
                every.append(named(found))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(base, spans_type), pa.array(every, spans_type)], ["id", "base", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = "array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(find, f"id {kind}, base {spans}, spans {spans}").withColumnRenamed("id", id_col)


def mask(text: str | None, field: SpanField) -> str | None:
    """The text with the name of its kind in place of every span; overlapping spans become one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in _all_spans(text, field)[1]:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in the text. Null texts stay null."""
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))

    def masked(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([mask(t, field) for t in batch["text"].to_pylist()], pa.string())], ["row", "text"])

    done = rows.mapInArrow(masked, rows.schema)
    return done.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
