"""Table-metadata documents of a warehouse, parsed into rows.

A warehouse keeps one JSON document per table commit under ``<table>/metadata/``. The
documents are parsed with a declared schema: 64-bit ids are read as BIGINT straight from
the JSON text, never through doubles, and a field type written as an object keeps its
JSON text. Only files named ``*.metadata.json`` whose body is a JSON object count;
version hints, temporary files and unparsable text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("required", T.BooleanType()),
        T.StructField("type", T.StringType()),
    ]
)
SCHEMA = T.StructType(
    [
        T.StructField("schema-id", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("fields", T.ArrayType(FIELD)),
    ]
)
PARTITION_FIELD = T.StructType(
    [
        T.StructField("source-id", T.IntegerType()),
        T.StructField("field-id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("transform", T.StringType()),
    ]
)
SPEC = T.StructType(
    [T.StructField("spec-id", T.IntegerType()), T.StructField("fields", T.ArrayType(PARTITION_FIELD))]
)
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot-id", T.LongType()),
        T.StructField("parent-snapshot-id", T.LongType()),
        T.StructField("sequence-number", T.LongType()),
        T.StructField("timestamp-ms", T.LongType()),
        T.StructField("schema-id", T.IntegerType()),
        T.StructField("summary", T.MapType(T.StringType(), T.StringType())),
        T.StructField("manifest-list", T.StringType()),
    ]
)
REF = T.StructType(
    [
        T.StructField("snapshot-id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("max-ref-age-ms", T.LongType()),
    ]
)
LOG_ENTRY = T.StructType([T.StructField("snapshot-id", T.LongType()), T.StructField("timestamp-ms", T.LongType())])

# The parts of a format-version 2 table-metadata document that are read.
DOCUMENT = T.StructType(
    [
        T.StructField("format-version", T.IntegerType()),
        T.StructField("table-uuid", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("last-sequence-number", T.LongType()),
        T.StructField("last-updated-ms", T.LongType()),
        T.StructField("last-column-id", T.IntegerType()),
        T.StructField("current-schema-id", T.IntegerType()),
        T.StructField("schemas", T.ArrayType(SCHEMA)),
        T.StructField("default-spec-id", T.IntegerType()),
        T.StructField("partition-specs", T.ArrayType(SPEC)),
        T.StructField("last-partition-id", T.IntegerType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("current-snapshot-id", T.LongType()),
        T.StructField("refs", T.MapType(T.StringType(), REF)),
        T.StructField("snapshots", T.ArrayType(SNAPSHOT)),
        T.StructField("snapshot-log", T.ArrayType(LOG_ENTRY)),
    ]
)

METADATA_SUFFIX = ".metadata.json"


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, body`` of every ``*.metadata.json`` file under a warehouse root, one row per file."""
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{METADATA_SUFFIX}")
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def documents(files: DataFrame) -> DataFrame:
    """Parse ``path, body`` rows into ``path, doc``, keeping only bodies that are one JSON object and nothing else."""
    named = files.where(F.col("path").endswith(METADATA_SUFFIX))
    # The parser stops after the first value. Followed by a digest of the text in an array, the whole
    # text has to be one value for the digest to come second.
    mark = F.md5(F.col("body").cast("binary"))
    whole = F.get_json_object(F.concat(F.lit("["), "body", F.lit(', "'), mark, F.lit('"]')), "$[1]") == mark
    is_object = F.json_object_keys("body").isNotNull() & whole
    parsed = named.where(is_object).select("path", F.from_json("body", DOCUMENT, {"mode": "PERMISSIVE"}).alias("doc"))
    return parsed.where(F.col("doc").isNotNull())


def newest_documents(docs: DataFrame) -> DataFrame:
    """Each table's newest document (greatest last-updated-ms, then path), with its file count.

    A commit that lost a race leaves a document with an older timestamp; it loses here.
    The pick is a partially aggregated ``max`` of (timestamp, path), joined back on path.
    """
    keyed = docs.select(
        F.col("doc.table-uuid").alias("table_uuid"),
        F.struct(F.col("doc.last-updated-ms").alias("t"), F.col("path").alias("p")).alias("k"),
    )
    pick = keyed.groupBy("table_uuid").agg(F.max("k").alias("k"), F.count(F.lit(1)).alias("files"))
    chosen = pick.select("table_uuid", F.col("k.p").alias("path"), F.col("files").cast("int").alias("files"))
    return docs.join(chosen, "path")
