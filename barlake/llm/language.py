"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent letter n-grams (one to three characters, with
word boundaries). A document gets the language whose profile its own ranking is least out of
place with: the sum, over the document's ranked n-grams, of how far each is from its rank in
the profile, an absent n-gram counting as the profile's full length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.batches import in_pieces
from barlake.llm.sampling import training_sample

PROFILE_SIZE = 300
UNDETERMINED = "und"
BOUNDARY = 1  # stands for anything between words; no letter has this code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as integers, ascending, with their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    if not len(points):
        return points, points
    x = np.concatenate(([BOUNDARY], np.where(_letters()[points], points, BOUNDARY), [BOUNDARY]))
    x = x[np.concatenate(([True], (x[1:] != BOUNDARY) | (x[:-1] != BOUNDARY)))]
    if len(x) < 2:
        return x[:0], x[:0]
    pairs = (x[:-1] << 21) | x[1:]
    triples = (pairs[:-1] << 21) | x[2:]
    return np.unique(np.concatenate((x[x != BOUNDARY], pairs, triples)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties go to the smaller code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class LanguageProfiles:
    """The profiles of all learned languages, as one table of ranks."""

    languages: list[str]
    grams: np.ndarray  # every n-gram in some profile, ascending
    ranks: np.ndarray  # a row for each language; the last column is for absent n-grams
    size: int = PROFILE_SIZE

    @classmethod
    def of(cls, ranked_grams: dict[str, list[int]], size: int = PROFILE_SIZE) -> LanguageProfiles:
        languages = sorted(ranked_grams)
        grams = np.unique(np.array([g for x in ranked_grams.values() for g in x], dtype=np.int64))
        ranks = np.full((len(languages), len(grams) + 1), size, dtype=np.int64)
        for row, language in zip(ranks, languages):
            own = ranked_grams[language]
            row[np.searchsorted(grams, own)] = np.arange(len(own))
        return cls(languages, grams, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and, as score, the share of the greatest distance it stays below."""
        own = ranked(*ngrams(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        places = self.ranks[:, np.where(known, at, len(self.grams))]
        distance = np.where(places == self.size, self.size, np.abs(places - np.arange(len(own)))).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def learn_profiles(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    rows_per_language: int = 3000, size: int = PROFILE_SIZE,
) -> LanguageProfiles:
    """Profiles from about ``rows_per_language`` labelled documents of each language.

    Rows without a language or text teach nothing; without any labelled row the result has
    no languages and predicts ``und``.
    """
    chosen = training_sample(
        labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")),
        "id", "lang", rows_per_language,
    )

    def count(batches):
        for batch in batches:
            by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                by_language.setdefault(lang, []).append(ngrams(text))
            for lang, found in by_language.items():
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64), "n": n})

    totals = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    totals = totals.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return LanguageProfiles.of(profiles, size)


def identify(docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column, ``lang_pred`` and ``score`` (0 to 1).

    A null text, an empty one or one without letters is ``und`` with score 0. Repeated rows
    stay repeated; other columns are not read, so their names cannot clash.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches):
        for batch in batches:
            found = [profiles.predict(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_known(docs: DataFrame, profiles: LanguageProfiles, least_score: float, text_col: str = "text") -> DataFrame:
    """The rows, whole and unchanged, whose text is in a learned language with at least a given score."""
    place = docs.columns.index(text_col)

    def choose(batches):
        for batch in in_pieces(batches):
            found = (profiles.predict(text) for text in batch.column(place).to_pylist())
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
