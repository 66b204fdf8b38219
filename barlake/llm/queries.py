"""The text operators applied to the tables of a lake folder, one function for each query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import archive, codes, html, jaccard, language, neighbours, personal, pieces, templates, toxicity, whitening
from barlake.session import scratch_path
from barlake.sources.lake import read_table

END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int):
    """Whether a document is kept from training: one part in ``parts``, dealt by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def token_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write all documents as one run of token ids, read the files back and report each document's place and checksum."""
    path = scratch_path(spark, "token-ids")
    codes.write_codes(read_table(spark, lake_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return codes.read_codes(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_language(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, lake_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(4, 2)))
    found = language.identify(docs, profiles)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document as subword pieces and decoded again, as digests, with one of where each piece ends in the text."""
    encoded = pieces.encode_pieces(read_table(spark, lake_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), F.sha2("ends", 256).alias("ends_sha256"),
    )


def nearest_vectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The five nearest vectors of one vector in fifty."""
    return neighbours.nearest_neighbours(read_table(spark, lake_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_text(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, lake_dir, "pages")
    found = html.extract_text(pages.withColumn("page", F.struct("page_id", "url")), id_col="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.near_duplicates(read_table(spark, lake_dir, "documents"))


def benchmark_leaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers or names in it."""
    return templates.find_leaks(read_table(spark, lake_dir, "documents"), read_table(spark, lake_dir, "benchmark"))


def personal_data(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and a digest of the well-formed ones."""
    docs = read_table(spark, lake_dir, "documents")
    found = personal.find_personal(docs, personal.learn_field(docs))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal.KINDS]

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    digest = F.sha2(listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, listed("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs = read_table(spark, lake_dir, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, lake_dir, "labels").where(~held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_archive(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write a web record for every page, read the archive back and report each page's payload and whose copy it is."""
    path = scratch_path(spark, "page-archive")
    archive.write_archive(read_table(spark, lake_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", "page:([0-9-]+)", 1).try_cast("long").alias("refers_to"),
    )


def embedding_whitening(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every embedding along the 16 main components of all, each scaled to a deviation of one."""
    white = whitening.whiten(read_table(spark, lake_dir, "embeddings"), components=16, steps=64)
    return white.withColumn("deviation", F.col("deviation").cast("long"))
