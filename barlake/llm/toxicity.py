"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features measure how densely a text uses words that toxic texts favour, how near those
stand to a second-person pronoun, and its capitals, exclamation and obfuscated words. The
words are learned from labelled texts; look-alike digits and signs in them are undone first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.sampling import training_sample
from barlake.session import checkpoint_dir

SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch sie ihnen tu te toi ton ta vous votre tú usted ustedes ti su".split())
LOOKALIKES = str.maketrans("013457@$", "oieastas")
FAR = 50  # words; a pronoun further off does not count as near
_OBFUSCATED = re.compile(r"[0-9@$*](?<=[^\W\d_].)[0-9@$*]*[^\W\d_]")  # digits and signs between two letters
_TRIM = ".,;:!?\"'()[]{}%$*&#|"


def _plain(word: str) -> str:
    word = word.strip(_TRIM)
    return word if word.isalpha() else word.translate(LOOKALIKES)


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Densities and rates of one text; all zero without words."""
    text = text or ""
    words = text.lower().split()
    if not words:
        return [0.0] * 10
    hits = [(i, lexicon[w]) for i, w in enumerate(map(_plain, words)) if w in lexicon]
    near = float(FAR)
    for i, _ in hits:
        around = words[max(0, i - FAR) : i + FAR]
        here = min(i, FAR)
        near = min([near, *(abs(k - here) for k, w in enumerate(around) if w.strip(_TRIM) in SECOND_PERSON)])
    n, letters, capitals = len(words), sum(map(str.isalpha, text)), sum(map(str.isupper, text))
    weights = [w for _, w in hits]
    return [
        len(hits) / n, float(len(hits)), float(len({words[i] for i, _ in hits})), sum(weights) / n, max(weights, default=0.0), near,
        capitals / (letters + 1), (text.count("!") + text.count("?")) / n, len(_OBFUSCATED.findall(text)) / n, math.log(n),
    ]


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Adds ``features`` to rows of ``id``, ``text`` and others, and drops the text."""
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def measure(batches):
        for batch in batches:
            found = pa.array([features(t, lexicon) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), found], [*(f.name for f in kept), "features"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(measure, f"{schema}, features array<double>").withColumn("features", array_to_vector("features"))


def _learn_lexicon(rows: DataFrame, least_texts: int, size: int) -> dict[str, float]:
    """Words with the log odds of being in a toxic text rather than another."""

    def count(batches):
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        texts = Counter()
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                found[toxic].update({_plain(w) for w in (text or "").lower().split()})
                texts[toxic] += 1
        words = sorted(found[0] | found[1])
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(["", *words], pa.string()),  # the empty word counts the texts
            "toxic": pa.array([texts[1], *(found[1][w] for w in words)], pa.int64()),
            "other": pa.array([texts[0], *(found[0][w] for w in words)], pa.int64()),
        })

    totals = rows.select("toxic", "text").mapInArrow(count, "word string, toxic long, other long").groupBy("word")
    totals = totals.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where((F.col("toxic") >= least_texts) | (F.col("word") == "")).checkpoint()
    every = totals.where("word = ''").agg(F.max("toxic").alias("toxic"), F.max("other").alias("other")).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) * ((every["other"] or 0) + 1) / ((every["toxic"] or 0) + 1))
    top = totals.where("word != ''").select("word", odds.alias("odds")).where("odds > 1.5").orderBy(F.desc("odds"), "word").limit(size)
    return {r["word"]: r["odds"] for r in top.collect()}


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 16_000, lexicon_size: int = 300,
) -> ToxicityModel:
    """Learn from about ``sample_rows`` labelled documents: a third each for words, trees and calibration.

    Documents without a label, and labels that are null, teach nothing. Without both kinds of
    label the model has no trees and scores every text 0.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = training_sample(known.withColumn("any", F.lit(1)), "id", "any", sample_rows).select("id", "toxic")
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    sample = sample.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(3)).cast("int")).checkpoint()
    lexicon = _learn_lexicon(sample.where("part = 0"), 5, lexicon_size)
    measured = _with_features(sample.where("part > 0"), lexicon).withColumn("toxic", F.col("toxic").cast("double")).checkpoint()
    if measured.groupBy("part", "toxic").count().count() < 4:
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=20, seed=5)
    trees = trees.fit(measured.where("part = 1").coalesce(2))
    raw = trees.transform(measured.where("part = 2")).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id column and ``score``, the calibrated chance that it is toxic.

    Null and empty texts are scored like any text, on features that are all zero. Repeated rows stay repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    scored = model.trees.transform(_with_features(rows, model.lexicon))
    scored = model.calibration.transform(scored.select("id", vector_to_array("probability")[1].alias("raw")))
    return scored.select(F.col("id").alias(id_col), F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")).alias("score"))
