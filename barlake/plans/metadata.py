"""Warehouse metadata queries: tables, snapshots, schemas, partition specs, refs and properties.

All read the lake's ``metadata_files`` (``path, body``); ``barlake.sources.metadata``
also reads the same rows straight from a warehouse folder. Each table is described by
its newest document; the per-file dump covers every document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans.lake import Lake
from barlake.sources import metadata as md


def _docs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return md.documents(Lake(spark, lake_dir).table("metadata_files"))


def _newest(spark: SparkSession, lake_dir: str) -> DataFrame:
    return md.newest_documents(_docs(spark, lake_dir))


def metadata_dump(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Top-level facts of every metadata document, one row per file."""
    d = _docs(spark, lake_dir)
    return d.select(
        "path",
        F.col("doc.table-uuid").alias("table_uuid"),
        F.col("doc.location").alias("location"),
        F.col("doc.format-version").alias("format_version"),
        F.col("doc.last-updated-ms").alias("last_updated_ms"),
        F.col("doc.current-schema-id").alias("current_schema_id"),
        F.col("doc.current-snapshot-id").alias("current_snapshot_id"),
        F.coalesce(F.size("doc.snapshots"), F.lit(0)).cast("int").alias("snapshots"),
        F.coalesce(F.size("doc.schemas"), F.lit(0)).cast("int").alias("schemas"),
    )


def table_metadata_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per table from its newest document, with its number of documents."""
    n = _newest(spark, lake_dir)
    return n.select(
        "table_uuid",
        "path",
        F.col("doc.location").alias("location"),
        F.col("doc.format-version").alias("format_version"),
        F.col("doc.current-snapshot-id").alias("current_snapshot_id"),
        F.col("doc.current-schema-id").alias("current_schema_id"),
        F.col("doc.default-spec-id").alias("default_spec_id"),
        F.col("doc.last-updated-ms").alias("last_updated_ms"),
        F.coalesce(F.size("doc.snapshots"), F.lit(0)).cast("int").alias("snapshots"),
        F.col("doc.properties").getItem("write.format.default").alias("write_format"),
        "files",
    )


def table_metadata_snapshots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every snapshot of every table's newest document, with its summary counts."""
    n = _newest(spark, lake_dir).select(
        "table_uuid", F.col("doc.current-snapshot-id").alias("cur"), F.explode("doc.snapshots").alias("s")
    )

    def summary_long(key: str):
        return F.col("s.summary").getItem(key).try_cast("bigint")

    return n.select(
        "table_uuid",
        F.col("s.snapshot-id").alias("snapshot_id"),
        F.col("s.parent-snapshot-id").alias("parent_snapshot_id"),
        F.col("s.sequence-number").alias("sequence_number"),
        F.timestamp_millis(F.col("s.timestamp-ms")).alias("committed_at"),
        F.col("s.schema-id").alias("schema_id"),
        F.col("s.summary").getItem("operation").alias("operation"),
        summary_long("added-records").alias("added_records"),
        summary_long("deleted-records").alias("deleted_records"),
        summary_long("total-records").alias("total_records"),
        F.coalesce(F.col("s.snapshot-id") == F.col("cur"), F.lit(False)).alias("is_current"),
    )


def table_metadata_schema_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every field of every schema version of every table."""
    n = _newest(spark, lake_dir).select(
        "table_uuid", F.col("doc.current-schema-id").alias("cur"), F.explode("doc.schemas").alias("sc")
    )
    f = n.select("table_uuid", "cur", F.col("sc.schema-id").alias("schema_id"), F.posexplode("sc.fields").alias("i", "f"))
    return f.select(
        "table_uuid",
        "schema_id",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("f.id").alias("field_id"),
        F.col("f.name").alias("name"),
        F.col("f.type").alias("type"),
        F.col("f.required").alias("required"),
        F.coalesce(F.col("schema_id") == F.col("cur"), F.lit(False)).alias("is_current"),
    )


def table_metadata_partition_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every partition field of every spec, with the source column's name in the current schema."""
    n = _newest(spark, lake_dir)
    specs = n.select(
        "table_uuid", F.col("doc.default-spec-id").alias("default_spec"), F.explode("doc.partition-specs").alias("sp")
    ).select("table_uuid", "default_spec", F.col("sp.spec-id").alias("spec_id"), F.posexplode("sp.fields").alias("i", "f"))
    current_fields = (
        n.select("table_uuid", F.col("doc.current-schema-id").alias("cur"), F.explode("doc.schemas").alias("sc"))
        .where(F.col("sc.schema-id") == F.col("cur"))
        .select("table_uuid", F.explode("sc.fields").alias("cf"))
        .select("table_uuid", F.col("cf.id").alias("source_id"), F.col("cf.name").alias("source_name"))
        .groupBy("table_uuid", "source_id")
        .agg(F.min("source_name").alias("source_name"))
    )
    flat = specs.select(
        "table_uuid",
        "spec_id",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("f.source-id").alias("source_id"),
        F.col("f.field-id").alias("field_id"),
        F.col("f.name").alias("name"),
        F.col("f.transform").alias("transform"),
        F.coalesce(F.col("spec_id") == F.col("default_spec"), F.lit(False)).alias("is_default"),
    )
    return flat.join(current_fields, ["table_uuid", "source_id"], "left").select(
        "table_uuid", "spec_id", "position", "source_id", "field_id", "name", "transform", "source_name", "is_default"
    )


def table_metadata_refs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Branches and tags of every table, the snapshot each points to, and whether it dangles."""
    n = _newest(spark, lake_dir)
    refs = n.select("table_uuid", F.col("doc.snapshots").alias("snaps"), F.explode("doc.refs").alias("ref_name", "r"))
    known = F.exists(F.coalesce(F.col("snaps"), F.array()), lambda s: s["snapshot-id"] == F.col("r.snapshot-id"))
    return refs.select(
        "table_uuid",
        "ref_name",
        F.col("r.type").alias("kind"),
        F.col("r.snapshot-id").alias("snapshot_id"),
        F.col("r.max-ref-age-ms").alias("max_ref_age_ms"),
        (~F.coalesce(known, F.lit(False))).alias("dangling"),
    )


def table_metadata_properties(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Table properties of every table, keys and values as written."""
    n = _newest(spark, lake_dir)
    return n.select("table_uuid", F.explode("doc.properties").alias("key", "value"))


def table_metadata_snapshot_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each table's snapshot log in order, and whether each snapshot is still listed."""
    n = _newest(spark, lake_dir).select(
        "table_uuid", F.col("doc.snapshots").alias("snaps"), F.posexplode("doc.snapshot-log").alias("i", "e")
    )
    known = F.exists(F.coalesce(F.col("snaps"), F.array()), lambda s: s["snapshot-id"] == F.col("e.snapshot-id"))
    return n.select(
        "table_uuid",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("e.snapshot-id").alias("snapshot_id"),
        F.timestamp_millis(F.col("e.timestamp-ms")).alias("made_current_at"),
        F.coalesce(known, F.lit(False)).alias("known"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

DOCS_SQL = """
docs AS (
  SELECT path, body, json_extract_string(body, '$."table-uuid"') AS table_uuid,
         CAST(json_extract_string(body, '$."last-updated-ms"') AS BIGINT) AS lu
  FROM metadata_files
  WHERE suffix(path, '.metadata.json') AND json_valid(body) AND json_type(body) = 'OBJECT'),
newest AS (
  SELECT * FROM (
    SELECT docs.*, row_number() OVER (PARTITION BY table_uuid ORDER BY lu DESC, path DESC) AS rn,
           count(*) OVER (PARTITION BY table_uuid) AS files
    FROM docs) WHERE rn = 1)"""


def _j(expr: str, key: str, typ: str | None = None) -> str:
    s = f"""json_extract_string({expr}, '$."{key}"')"""
    return f"CAST({s} AS {typ})" if typ else s


METADATA_DUMP_SQL = "WITH " + DOCS_SQL.strip() + f"""
SELECT path, table_uuid, {_j('body', 'location')} AS location, {_j('body', 'format-version', 'INTEGER')} AS format_version,
       lu AS last_updated_ms, {_j('body', 'current-schema-id', 'INTEGER')} AS current_schema_id,
       {_j('body', 'current-snapshot-id', 'BIGINT')} AS current_snapshot_id,
       CAST(coalesce(json_array_length(body, '$.snapshots'), 0) AS INTEGER) AS snapshots,
       CAST(coalesce(json_array_length(body, '$.schemas'), 0) AS INTEGER) AS schemas
FROM docs"""

TABLE_METADATA_TABLES_SQL = "WITH " + DOCS_SQL.strip() + f"""
SELECT table_uuid, path, {_j('body', 'location')} AS location, {_j('body', 'format-version', 'INTEGER')} AS format_version,
       {_j('body', 'current-snapshot-id', 'BIGINT')} AS current_snapshot_id,
       {_j('body', 'current-schema-id', 'INTEGER')} AS current_schema_id,
       {_j('body', 'default-spec-id', 'INTEGER')} AS default_spec_id, lu AS last_updated_ms,
       CAST(coalesce(json_array_length(body, '$.snapshots'), 0) AS INTEGER) AS snapshots,
       json_extract_string(body, '$.properties."write.format.default"') AS write_format,
       CAST(files AS INTEGER) AS files
FROM newest"""

TABLE_METADATA_SNAPSHOTS_SQL = "WITH " + DOCS_SQL.strip() + f""",
s AS (SELECT table_uuid, {_j('body', 'current-snapshot-id', 'BIGINT')} AS cur,
             unnest(json_extract(body, '$.snapshots[*]')) AS s FROM newest)
SELECT table_uuid, {_j('s', 'snapshot-id', 'BIGINT')} AS snapshot_id,
       {_j('s', 'parent-snapshot-id', 'BIGINT')} AS parent_snapshot_id,
       {_j('s', 'sequence-number', 'BIGINT')} AS sequence_number,
       epoch_ms({_j('s', 'timestamp-ms', 'BIGINT')}) AS committed_at,
       {_j('s', 'schema-id', 'INTEGER')} AS schema_id,
       json_extract_string(s, '$.summary.operation') AS operation,
       TRY_CAST(json_extract_string(s, '$.summary."added-records"') AS BIGINT) AS added_records,
       TRY_CAST(json_extract_string(s, '$.summary."deleted-records"') AS BIGINT) AS deleted_records,
       TRY_CAST(json_extract_string(s, '$.summary."total-records"') AS BIGINT) AS total_records,
       coalesce({_j('s', 'snapshot-id', 'BIGINT')} = cur, false) AS is_current
FROM s"""

TABLE_METADATA_SCHEMA_FIELDS_SQL = "WITH " + DOCS_SQL.strip() + f""",
sc AS (SELECT table_uuid, {_j('body', 'current-schema-id', 'INTEGER')} AS cur,
              unnest(json_extract(body, '$.schemas[*]')) AS sc FROM newest),
f AS (SELECT table_uuid, cur, {_j('sc', 'schema-id', 'INTEGER')} AS schema_id,
             unnest(json_extract(sc, '$.fields[*]')) AS f,
             generate_subscripts(json_extract(sc, '$.fields[*]'), 1) AS position FROM sc)
SELECT table_uuid, schema_id, CAST(position AS INTEGER) AS position, {_j('f', 'id', 'INTEGER')} AS field_id,
       {_j('f', 'name')} AS name, {_j('f', 'type')} AS type, {_j('f', 'required', 'BOOLEAN')} AS required,
       coalesce(schema_id = cur, false) AS is_current
FROM f"""

TABLE_METADATA_PARTITION_FIELDS_SQL = "WITH " + DOCS_SQL.strip() + f""",
sc AS (SELECT table_uuid, {_j('body', 'current-schema-id', 'INTEGER')} AS cur,
              unnest(json_extract(body, '$.schemas[*]')) AS sc FROM newest),
cf AS (SELECT table_uuid, unnest(json_extract(sc, '$.fields[*]')) AS f FROM sc
       WHERE {_j('sc', 'schema-id', 'INTEGER')} = cur),
names AS (SELECT table_uuid, {_j('f', 'id', 'INTEGER')} AS source_id, min({_j('f', 'name')}) AS source_name
          FROM cf GROUP BY ALL),
sp AS (SELECT table_uuid, {_j('body', 'default-spec-id', 'INTEGER')} AS dflt,
              unnest(json_extract(body, '$."partition-specs"[*]')) AS sp FROM newest),
pf AS (SELECT table_uuid, dflt, {_j('sp', 'spec-id', 'INTEGER')} AS spec_id,
              unnest(json_extract(sp, '$.fields[*]')) AS f,
              generate_subscripts(json_extract(sp, '$.fields[*]'), 1) AS position FROM sp)
SELECT pf.table_uuid, spec_id, CAST(position AS INTEGER) AS position, {_j('f', 'source-id', 'INTEGER')} AS source_id,
       {_j('f', 'field-id', 'INTEGER')} AS field_id, {_j('f', 'name')} AS name, {_j('f', 'transform')} AS transform,
       names.source_name, coalesce(spec_id = dflt, false) AS is_default
FROM pf LEFT JOIN names ON names.table_uuid = pf.table_uuid AND names.source_id = {_j('f', 'source-id', 'INTEGER')}"""

TABLE_METADATA_REFS_SQL = "WITH " + DOCS_SQL.strip() + f""",
k AS (SELECT table_uuid, body, unnest(json_keys(body, '$.refs')) AS ref_name FROM newest),
r AS (SELECT table_uuid, body, ref_name, json_extract(body, '$.refs."' || ref_name || '"') AS r FROM k),
ids AS (SELECT table_uuid, {_j('s', 'snapshot-id', 'BIGINT')} AS sid
        FROM (SELECT table_uuid, unnest(json_extract(body, '$.snapshots[*]')) AS s FROM newest))
SELECT table_uuid, ref_name, {_j('r', 'type')} AS kind, {_j('r', 'snapshot-id', 'BIGINT')} AS snapshot_id,
       {_j('r', 'max-ref-age-ms', 'BIGINT')} AS max_ref_age_ms,
       NOT EXISTS (SELECT 1 FROM ids WHERE ids.table_uuid = r.table_uuid AND ids.sid = {_j('r', 'snapshot-id', 'BIGINT')}) AS dangling
FROM r"""

TABLE_METADATA_PROPERTIES_SQL = "WITH " + DOCS_SQL.strip() + """,
k AS (SELECT table_uuid, body, unnest(json_keys(body, '$.properties')) AS key FROM newest)
SELECT table_uuid, key, json_extract_string(body, '$.properties."' || key || '"') AS value FROM k"""

TABLE_METADATA_SNAPSHOT_LOG_SQL = "WITH " + DOCS_SQL.strip() + f""",
l AS (SELECT table_uuid, unnest(json_extract(body, '$."snapshot-log"[*]')) AS e,
             generate_subscripts(json_extract(body, '$."snapshot-log"[*]'), 1) AS position FROM newest),
ids AS (SELECT table_uuid, {_j('s', 'snapshot-id', 'BIGINT')} AS sid
        FROM (SELECT table_uuid, unnest(json_extract(body, '$.snapshots[*]')) AS s FROM newest))
SELECT table_uuid, CAST(position AS INTEGER) AS position, {_j('e', 'snapshot-id', 'BIGINT')} AS snapshot_id,
       epoch_ms({_j('e', 'timestamp-ms', 'BIGINT')}) AS made_current_at,
       EXISTS (SELECT 1 FROM ids WHERE ids.table_uuid = l.table_uuid AND ids.sid = {_j('e', 'snapshot-id', 'BIGINT')}) AS known
FROM l"""
