"""From raw documents to encoded training text, in five stages.

Each stage works on everything its predecessor kept: documents in no known language go, one of
each group of near copies stays, documents with benchmark items go, personal data is masked, and
the rest is encoded to subword pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import jaccard, language, personal, pieces, templates
from barlake.llm.queries import tokenizer_file
from barlake.session import scratch_path
from barlake.sources.lake import read_table

LEAST_LIKENESS = 0.05  # language scores below this mean that a text is like no learned language


def keep_known_languages(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones are in.

    A text without letters goes, and so does one that shares next to no n-grams with any
    language. Without any labelled document nothing is known and nothing stays.
    """
    return language.keep_known(docs, language.learn_profiles(docs), LEAST_LIKENESS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows without an id all stay.

    Of rows with the same id, the one with the first text in order stays.
    """
    chosen = jaccard.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = docs.join(chosen, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", *rest)).alias("row"))
    return kept.select("doc_id", "row.*").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; one without an id is looked up by its text."""
    benchmark = read_table(spark, lake_dir, "benchmark")
    kept = docs.join(templates.find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return kept
    own = F.xxhash64("text")
    leaks = templates.find_leaks(nameless.select(own.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak")).distinct()
    return kept.where("doc_id is not null").union(nameless.join(leaks, own == F.col("leak"), "left_anti"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    masked = personal.mask_personal(docs, personal.learn_field(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, lake_dir: str) -> DataFrame:
    """All documents as packed piece ids, with where each piece ends in the text."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "ids", "ends")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake folder; each result is written and read again."""
    docs = read_table(spark, lake_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, lake_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
