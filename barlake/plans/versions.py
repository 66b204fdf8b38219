"""Versioned bar table queries: time travel, branches, tags, diffs, merges and history.

The versioned table is the lake's ``bar_changes`` log with ``table_commits`` and
``table_refs``. Ref lookups and the next version number are single values resolved on
the driver, as a table format resolves a snapshot id; all row work runs as Spark joins
and aggregates over the change log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import guards, normalize
from barlake.operators import requests as req_ops
from barlake.operators import versioning as V
from barlake.plans.lake import Lake
from barlake.plans.oracle_sql import PARSED_REQUESTS_CTE, classified
from barlake.schema import BAR_COLUMNS, BAR_KEY, MEASURE_COLUMNS
from barlake.session import scratch_path
from barlake.sources.version_store import VersionStore

CHANGE_COLUMNS = [*BAR_COLUMNS, "_version", "_op"]
UTC = dt.timezone.utc


def _start(spark: SparkSession, name: str, version: int) -> DataFrame:
    return spark.createDataFrame([(name, version)], "name string, version bigint")


def ref_state(lake: Lake, name: str, kind: str | None = None) -> DataFrame:
    """The state of a ref (branch or tag), bar table columns."""
    v = V.resolve_ref(lake.refs, name, kind)
    return version_state(lake, v)


def version_state(lake: Lake, version: int) -> DataFrame:
    anc = V.ancestors(lake.commits, _start(lake.spark, "v", version))
    return V.states(lake.changes, anc).select(*BAR_COLUMNS)


# SQL pieces: ancestry by recursive CTE, state by ranking.
ANCESTRY_SQL = """
anc(name, version, depth) AS (
  SELECT name, version, 0 FROM starts
  UNION ALL
  SELECT a.name, c.parent_version, a.depth + 1
  FROM anc a JOIN table_commits c ON c.version = a.version
  WHERE c.parent_version IS NOT NULL)"""

STATES_SQL = """
ranked_changes AS (
  SELECT a.name, ch.*,
         row_number() OVER (PARTITION BY a.name, ch.symbol, ch.trade_date ORDER BY ch._version DESC) AS rn
  FROM bar_changes ch JOIN (SELECT DISTINCT name, version FROM anc) a ON ch._version = a.version),
states AS (SELECT * FROM ranked_changes WHERE rn = 1 AND _op <> 'delete')"""

BAR_SELECT = "trade_date, open, high, low, close, adj_close, volume, symbol"


def _recursive(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts)


def time_travel_version(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The versioned table as of tag ``train-2024h1``, seeing only that version's history."""
    return ref_state(Lake(spark, lake_dir), "train-2024h1")


TIME_TRAVEL_VERSION_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'train-2024h1')", ANCESTRY_SQL, STATES_SQL
) + f"\nSELECT {BAR_SELECT} FROM states"


def branch_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Branch ``dev``: what it inherited plus its own changes."""
    return ref_state(Lake(spark, lake_dir), "dev", "branch")


BRANCH_READ_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'dev' AND kind = 'branch')", ANCESTRY_SQL, STATES_SQL
) + f"\nSELECT {BAR_SELECT} FROM states"


def as_of_time(lake: Lake, branch: str, at: dt.datetime) -> int:
    """The branch's version current at ``at`` (latest commit at or before it)."""
    head = V.resolve_ref(lake.refs, branch)
    chain = V.ancestors(lake.commits, _start(lake.spark, branch, head))
    return V.version_at_time(lake.commits, chain, at)


TRAVEL_TIME = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)


def time_travel_timestamp(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Branch ``main`` as it stood at 2024-03-31 23:59:59 UTC."""
    lake = Lake(spark, lake_dir)
    chain = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main"]))
    _, depth = V.at_time(lake.commits, chain, TRAVEL_TIME)
    return V.states(lake.changes, chain.where(F.col("depth") >= depth)).select(*BAR_COLUMNS)


def _at_time_sql(ts: str) -> str:
    return f"""
at_time AS (
  SELECT arg_max(c.version, c.committed_at) AS version
  FROM main_chain m JOIN table_commits c ON c.version = m.version
  WHERE c.committed_at <= TIMESTAMPTZ '{ts}+00')"""


TIME_TRAVEL_TIMESTAMP_SQL = _recursive(
    "starts0 AS (SELECT name, version FROM table_refs WHERE name = 'main')",
    """chain0(version) AS (
  SELECT version FROM starts0
  UNION ALL
  SELECT c.parent_version FROM chain0 a JOIN table_commits c ON c.version = a.version WHERE c.parent_version IS NOT NULL)""",
    "main_chain AS (SELECT version FROM chain0)",
    _at_time_sql("2024-03-31 23:59:59"),
    "starts AS (SELECT 'v' AS name, version FROM at_time)",
    ANCESTRY_SQL,
    STATES_SQL,
) + f"\nSELECT {BAR_SELECT} FROM states"


TAG_TIME = dt.datetime(2024, 9, 30, 23, 59, 59, tzinfo=UTC)


def tag(refs: DataFrame, name: str, version: int) -> DataFrame:
    """``refs`` with a new tag; an existing name is an error. No change data is copied."""
    if refs.where(F.col("name") == name).limit(1).count():
        raise ValueError(f"ref {name!r} already exists")
    new = refs.sparkSession.createDataFrame([(name, "tag", version)], "name string, kind string, version bigint")
    return refs.unionByName(new)


def tag_ref(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tag ``q3-review`` on main as of 2024-09-30 23:59:59 UTC; the refs afterwards."""
    lake = Lake(spark, lake_dir)
    return tag(lake.refs, "q3-review", as_of_time(lake, "main", TAG_TIME))


TAG_REF_SQL = _recursive(
    "starts0 AS (SELECT name, version FROM table_refs WHERE name = 'main')",
    """chain0(version) AS (
  SELECT version FROM starts0
  UNION ALL
  SELECT c.parent_version FROM chain0 a JOIN table_commits c ON c.version = a.version WHERE c.parent_version IS NOT NULL)""",
    "main_chain AS (SELECT version FROM chain0)",
    _at_time_sql("2024-09-30 23:59:59"),
) + "\nSELECT name, kind, version FROM table_refs UNION ALL SELECT 'q3-review', 'tag', version FROM at_time"


def dataset_fingerprint(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Row count and content fingerprint of every branch and tag's state."""
    lake = Lake(spark, lake_dir)
    refs = lake.refs.select("name", "version")
    prints = V.ref_fingerprints(lake.changes, V.ancestors(lake.commits, refs), [r["name"] for r in refs.collect()], BAR_COLUMNS)
    return refs.join(prints, "name", "left").select(
        "name", "version", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("fingerprint"), F.sha2(F.lit("0::"), 256)).alias("fingerprint"),
    )


def commit_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Main's commits, newest first by depth, with the rows each upserted and deleted."""
    lake = Lake(spark, lake_dir)
    head = V.resolve_ref(lake.refs, "main")
    chain = V.ancestors(lake.commits, _start(spark, "main", head))
    counts = lake.changes.groupBy("_version").agg(
        F.count_if(F.col("_op") == V.UPSERT).alias("upserts"),
        F.count_if(F.col("_op") == V.DELETE).alias("deletes"),
    ).withColumnRenamed("_version", "version")
    return (
        chain.select("version", "depth")
        .join(lake.commits, "version")
        .join(counts, "version", "left")
        .select(
            "version", "parent_version", "merged_version", "branch", "committed_at", "message",
            F.coalesce("upserts", F.lit(0)).alias("upserts"),
            F.coalesce("deletes", F.lit(0)).alias("deletes"),
            F.col("depth").cast("int").alias("depth"),
        )
    )


COMMIT_HISTORY_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'main')", ANCESTRY_SQL
) + """,
counts AS (SELECT _version AS version, count(*) FILTER (WHERE _op = 'upsert') AS upserts,
                  count(*) FILTER (WHERE _op = 'delete') AS deletes FROM bar_changes GROUP BY _version)
SELECT c.version, c.parent_version, c.merged_version, c.branch, c.committed_at, c.message,
       coalesce(upserts, 0) AS upserts, coalesce(deletes, 0) AS deletes, CAST(a.depth AS INTEGER) AS depth
FROM anc a JOIN table_commits c ON c.version = a.version LEFT JOIN counts ON counts.version = a.version"""


def commit_ancestry(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every ref's full parent history with depths."""
    lake = Lake(spark, lake_dir)
    anc = V.ancestors(lake.commits, V.ref_starts(lake.refs))
    return anc.select("name", "version", F.col("depth").cast("int").alias("depth"))


COMMIT_ANCESTRY_SQL = _recursive("starts AS (SELECT name, version FROM table_refs)", ANCESTRY_SQL) + """
SELECT name, version, CAST(depth AS INTEGER) AS depth FROM anc"""


def incremental_read(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Net change per key on main since tag ``eoy-2023``: the newest change in the new commits."""
    lake = Lake(spark, lake_dir)
    starts = V.ref_starts(lake.refs, ["main", "eoy-2023"])
    anc = V.ancestors(lake.commits, starts)
    new = anc.where(F.col("name") == "main").select("version").join(
        anc.where(F.col("name") == "eoy-2023").select("version"), "version", "left_anti"
    ).select(F.lit("new").alias("name"), "version")
    return V.states(lake.changes, new, keep_deletes=True).select(*CHANGE_COLUMNS)


INCREMENTAL_READ_SQL = _recursive(
    "starts0 AS (SELECT name, version FROM table_refs WHERE name IN ('main', 'eoy-2023'))",
    """anc0(name, version) AS (
  SELECT name, version FROM starts0
  UNION ALL
  SELECT a.name, c.parent_version FROM anc0 a JOIN table_commits c ON c.version = a.version
  WHERE c.parent_version IS NOT NULL)""",
    """anc AS (SELECT 'new' AS name, version FROM anc0 WHERE name = 'main'
            EXCEPT SELECT 'new', version FROM anc0 WHERE name = 'eoy-2023')""",
    """ranked_changes AS (
  SELECT ch.*, row_number() OVER (PARTITION BY ch.symbol, ch.trade_date ORDER BY ch._version DESC) AS rn
  FROM bar_changes ch JOIN anc a ON ch._version = a.version)""",
) + f"\nSELECT {BAR_SELECT}, _version, _op FROM ranked_changes WHERE rn = 1"


def version_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys present at every commit of main's history.

    Rather than rebuilding each state, each key's changes along the chain are ordered
    and turned into +1 (becomes present) and -1 (becomes absent) events; a running sum
    over the commits then gives every version's row count in one pass.
    """
    from pyspark.sql import Window

    lake = Lake(spark, lake_dir)
    head = V.resolve_ref(lake.refs, "main")
    chain = V.ancestors(lake.commits, _start(spark, "main", head)).select("version", "depth")
    chain_b = F.broadcast(chain.withColumnRenamed("version", "_version"))
    on_chain = lake.changes.select(*BAR_KEY, "_version", "_op").join(chain_b, "_version")
    w = Window.partitionBy(*BAR_KEY).orderBy(F.col("depth").desc())
    prev = F.lag("_op").over(w)
    is_up = F.col("_op") == V.UPSERT
    was_up = prev == V.UPSERT
    delta = F.when(is_up & ~F.coalesce(was_up, F.lit(False)), 1).when(~is_up & F.coalesce(was_up, F.lit(False)), -1).otherwise(0)
    per_version = on_chain.select("_version", delta.alias("d")).groupBy("_version").agg(F.sum("d").alias("d"))
    steps = chain.join(per_version.withColumnRenamed("_version", "version"), "version", "left").join(
        lake.commits.select("version", "committed_at"), "version"
    )
    run = Window.orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        "version", "committed_at", F.sum(F.coalesce("d", F.lit(0))).over(run).cast("bigint").alias("rows")
    )


VERSION_ROW_COUNTS_SQL = _recursive(
    "starts0 AS (SELECT name, version FROM table_refs WHERE name = 'main')",
    """chain0(version) AS (
  SELECT version FROM starts0
  UNION ALL
  SELECT c.parent_version FROM chain0 a JOIN table_commits c ON c.version = a.version WHERE c.parent_version IS NOT NULL)""",
    "starts AS (SELECT CAST(version AS VARCHAR) AS name, version FROM chain0)",
    ANCESTRY_SQL,
    STATES_SQL,
) + """
SELECT c.version, c.committed_at, coalesce(n, 0) AS rows
FROM chain0 m JOIN table_commits c ON c.version = m.version
LEFT JOIN (SELECT name, count(*) AS n FROM states GROUP BY name) s ON s.name = CAST(m.version AS VARCHAR)"""


def snapshot_diff(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys inserted, updated or deleted from tag ``train-2024h1`` to branch ``dev``."""
    lake = Lake(spark, lake_dir)
    anc = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["train-2024h1", "dev"]))
    both = V.side_by_side(lake.changes, anc, {"before": "train-2024h1", "after": "dev"})
    return V.changed_keys(both).select("symbol", "trade_date", "change", *MEASURE_COLUMNS)


TWO_STATES = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name IN ('{a}', '{b}'))", ANCESTRY_SQL, STATES_SQL
)

SAME_ROW = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in MEASURE_COLUMNS)

SNAPSHOT_DIFF_SQL = TWO_STATES.format(a="train-2024h1", b="dev") + f""",
b AS (SELECT * FROM states WHERE name = 'train-2024h1'),
a AS (SELECT * FROM states WHERE name = 'dev')
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.trade_date, b.trade_date) AS trade_date,
       CASE WHEN b.symbol IS NULL THEN 'inserted' WHEN a.symbol IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       a.open, a.high, a.low, a.close, a.adj_close, a.volume
FROM b FULL OUTER JOIN a ON a.symbol = b.symbol AND a.trade_date = b.trade_date
WHERE b.symbol IS NULL OR a.symbol IS NULL OR NOT ({SAME_ROW})"""


def snapshot_diff_unkeyed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The plain stored table against main's state, as multisets of whole rows."""
    lake = Lake(spark, lake_dir)
    after = ref_state(lake, "main")
    return V.multiset_diff(lake.stored.select(*BAR_COLUMNS), after)


SNAPSHOT_DIFF_UNKEYED_SQL = _recursive(
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'main')", ANCESTRY_SQL, STATES_SQL
) + f""",
nb AS (SELECT {BAR_SELECT}, count(*) AS n FROM stored_bars GROUP BY ALL),
na AS (SELECT {BAR_SELECT}, count(*) AS n FROM states GROUP BY ALL),
j AS (
  SELECT coalesce(nb.trade_date, na.trade_date) AS trade_date, coalesce(nb.open, na.open) AS open,
         coalesce(nb.high, na.high) AS high, coalesce(nb.low, na.low) AS low, coalesce(nb.close, na.close) AS close,
         coalesce(nb.adj_close, na.adj_close) AS adj_close, coalesce(nb.volume, na.volume) AS volume,
         coalesce(nb.symbol, na.symbol) AS symbol, coalesce(nb.n, 0) - coalesce(na.n, 0) AS d
  FROM nb FULL OUTER JOIN na ON {" AND ".join(f"nb.{c} IS NOT DISTINCT FROM na.{c}" for c in BAR_COLUMNS)})
SELECT {BAR_SELECT}, CASE WHEN d > 0 THEN 'removed' ELSE 'added' END AS side, CAST(abs(d) AS BIGINT) AS copies
FROM j WHERE d <> 0"""


def staged_store(lake: Lake, name: str) -> VersionStore:
    """A version store that extends the lake's change log with its own commits."""
    root = scratch_path(lake.spark, name)
    table = f"lake.{name}_{root.rsplit('-', 1)[-1]}"
    return VersionStore(lake.spark, root, table, lake.changes, lake.commits, lake.refs)


def rollback_to_tag(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Restore main to tag ``eoy-2023`` by a new commit that keeps history; its changes.

    The changes are committed on main in a store extending the lake's log (changes, a
    commit whose parent is the old head, the moved ref) and read back from it.
    """
    lake = Lake(spark, lake_dir)
    anc = V.ancestors(lake.commits, V.ref_starts(lake.refs, ["main", "eoy-2023"]))
    store = staged_store(lake, "rollback_to_tag")
    ch = V.restoring_changes(V.side_by_side(lake.changes, anc, {"before": "main", "after": "eoy-2023"}), F.lit(None))
    version = store.commit(ch.drop("_version"), "main", "restore tag eoy-2023")
    return store.committed(version).select(*CHANGE_COLUMNS)


ROLLBACK_TO_TAG_SQL = TWO_STATES.format(a="main", b="eoy-2023") + f""",
cur AS (SELECT * FROM states WHERE name = 'main'),
tgt AS (SELECT * FROM states WHERE name = 'eoy-2023'),
nv AS (SELECT max(version) + 1 AS v FROM table_commits)
SELECT coalesce(tgt.trade_date, cur.trade_date) AS trade_date, tgt.open, tgt.high, tgt.low, tgt.close,
       tgt.adj_close, tgt.volume, coalesce(tgt.symbol, cur.symbol) AS symbol, nv.v AS _version,
       CASE WHEN tgt.symbol IS NULL THEN 'delete' ELSE 'upsert' END AS _op
FROM cur FULL OUTER JOIN tgt ON cur.symbol = tgt.symbol AND cur.trade_date = tgt.trade_date, nv
WHERE cur.symbol IS NULL OR tgt.symbol IS NULL
   OR NOT ({" AND ".join(f"cur.{c} IS NOT DISTINCT FROM tgt.{c}" for c in MEASURE_COLUMNS)})"""


def merge_base_version(lake: Lake, ours: str = "main", theirs: str = "dev") -> tuple[int, int, int | None]:
    """Heads of two branches and their newest common ancestor (parent and merge links)."""
    o, t = V.resolve_ref(lake.refs, ours), V.resolve_ref(lake.refs, theirs)
    starts = lake.spark.createDataFrame([("o", o), ("t", t)], "name string, version bigint")
    anc = V.ancestors(lake.commits, starts, follow_merges=True)
    common = anc.where(F.col("name") == "o").select("version").join(
        anc.where(F.col("name") == "t").select("version"), "version"
    )
    base = common.agg(F.max("version").alias("b")).first()["b"]
    return o, t, (None if base is None else int(base))


def merge_base(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Newest common ancestor of main and dev, following parent and merge links."""
    o, t, b = merge_base_version(Lake(spark, lake_dir))
    return spark.createDataFrame([(o, t, b)], "ours_head bigint, theirs_head bigint, base_version bigint")


DAG_SQL = """
dag(name, version) AS (
  SELECT name, version FROM starts
  UNION
  SELECT d.name, l.p FROM dag d JOIN (
      SELECT version, parent_version AS p FROM table_commits WHERE parent_version IS NOT NULL
      UNION ALL SELECT version, merged_version FROM table_commits WHERE merged_version IS NOT NULL) l
    ON l.version = d.version)"""

BASE_SQL = _recursive(
    "starts AS (SELECT CASE name WHEN 'main' THEN 'o' ELSE 't' END AS name, version FROM table_refs WHERE name IN ('main', 'dev'))",
    DAG_SQL,
    """mb AS (SELECT (SELECT version FROM table_refs WHERE name = 'main') AS ours_head,
                  (SELECT version FROM table_refs WHERE name = 'dev') AS theirs_head,
                  (SELECT max(o.version) FROM dag o JOIN dag t ON o.version = t.version
                   WHERE o.name = 'o' AND t.name = 't') AS base_version)""",
)

MERGE_BASE_SQL = BASE_SQL + "\nSELECT ours_head, theirs_head, base_version FROM mb"


def three_states(lake: Lake):
    """Base, ours (main) and theirs (dev) states side by side per key, and the heads of ours and theirs."""
    o, t, b = merge_base_version(lake)
    rows = [("ours", o), ("theirs", t)] + ([("base", b)] if b is not None else [])
    starts = lake.spark.createDataFrame(rows, "name string, version bigint")
    sides = {n: n for n in ("base", "ours", "theirs")}
    return V.side_by_side(lake.changes, V.ancestors(lake.commits, starts), sides), o, t


def merge_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Changes main must commit to take dev's changes since their merge base."""
    lake = Lake(spark, lake_dir)
    three, _, _ = three_states(lake)
    changes, _ = V.merge(three, F.lit(V.next_version(lake.commits)).cast("bigint"))
    return changes.select(*CHANGE_COLUMNS)


THREE_SQL = """
st_starts AS (
  SELECT 'ours' AS name, ours_head AS version FROM mb UNION ALL
  SELECT 'theirs', theirs_head FROM mb UNION ALL
  SELECT 'base', base_version FROM mb WHERE base_version IS NOT NULL)""", """
anc(name, version) AS (
  SELECT name, version FROM st_starts
  UNION ALL
  SELECT a.name, c.parent_version FROM anc a JOIN table_commits c ON c.version = a.version
  WHERE c.parent_version IS NOT NULL)"""


def _side(n: str) -> str:
    return f"{n} AS (SELECT * FROM states WHERE name = '{n}')"


KEYED_THREE_SQL = BASE_SQL + ",\n" + ",\n".join(p.strip() for p in THREE_SQL) + ",\n" + STATES_SQL.strip() + ",\n" + ",\n".join(
    [_side("base"), _side("ours"), _side("theirs")]
) + """,
keys AS (SELECT symbol, trade_date FROM states GROUP BY symbol, trade_date),
j AS (
  SELECT k.symbol AS ksym, k.trade_date AS kdate,
         base.symbol AS b_sym, ours.symbol AS o_sym, theirs.symbol AS t_sym,
         base.open AS b_open, base.high AS b_high, base.low AS b_low, base.close AS b_close, base.adj_close AS b_adj_close, base.volume AS b_volume,
         ours.open AS o_open, ours.high AS o_high, ours.low AS o_low, ours.close AS o_close, ours.adj_close AS o_adj_close, ours.volume AS o_volume,
         theirs.open AS t_open, theirs.high AS t_high, theirs.low AS t_low, theirs.close AS t_close, theirs.adj_close AS t_adj_close, theirs.volume AS t_volume
  FROM keys k
  LEFT JOIN base ON base.symbol = k.symbol AND base.trade_date = k.trade_date
  LEFT JOIN ours ON ours.symbol = k.symbol AND ours.trade_date = k.trade_date
  LEFT JOIN theirs ON theirs.symbol = k.symbol AND theirs.trade_date = k.trade_date)"""


def _flat_same(a: str, b: str) -> str:
    cond = " AND ".join(f"{a}_{c} IS NOT DISTINCT FROM {b}_{c}" for c in MEASURE_COLUMNS)
    return f"(({a}_sym IS NULL AND {b}_sym IS NULL) OR ({a}_sym IS NOT NULL AND {b}_sym IS NOT NULL AND {cond}))"


MERGE_CHANGES_SQL = KEYED_THREE_SQL + f"""
SELECT kdate AS trade_date, t_open AS open, t_high AS high, t_low AS low, t_close AS close, t_adj_close AS adj_close,
       t_volume AS volume, ksym AS symbol, (SELECT max(version) + 1 FROM table_commits) AS _version,
       CASE WHEN t_sym IS NULL THEN 'delete' ELSE 'upsert' END AS _op
FROM j WHERE NOT {_flat_same('t', 'b')} AND {_flat_same('o', 'b')}"""


def merge_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Keys both branches changed differently since their merge base."""
    lake = Lake(spark, lake_dir)
    three, _, _ = three_states(lake)
    _, conflicts = V.merge(three, F.lit(0))
    return conflicts


def _kind(s: str) -> str:
    return f"CASE WHEN b_sym IS NULL THEN 'inserted' WHEN {s}_sym IS NULL THEN 'deleted' ELSE 'updated' END"


MERGE_CONFLICTS_SQL = KEYED_THREE_SQL + f"""
SELECT ksym AS symbol, kdate AS trade_date, {_kind('o')} AS ours_change, {_kind('t')} AS theirs_change
FROM j WHERE NOT {_flat_same('t', 'b')} AND NOT {_flat_same('o', 'b')} AND NOT {_flat_same('o', 't')}"""


# Data checks that gate a promotion: name and the condition a violating row meets.
AUDIT_CHECKS = {
    "high_below_low": "high < low",
    "close_outside_range": "close > high OR close < low",
    "nonpositive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "negative_volume": "volume < 0",
    "missing_close": "close IS NULL OR isnan(close)",
}


def audit(df: DataFrame, checks: dict[str, str] = AUDIT_CHECKS) -> DataFrame:
    """One row per check with its violation count and whether it passed: a single aggregate.

    A check whose condition is null on a row (a missing value) does not count it.
    """
    one = df.agg(*[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(name) for name, cond in checks.items()])
    entries = [F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in checks]
    return one.select(F.inline(F.array(*entries))).withColumn("passed", F.col("violations") == 0)


def promotion_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The audit checks over main with dev merged in (conflicts keep main's rows)."""
    three, _, _ = three_states(Lake(spark, lake_dir))
    return audit(V.merged_state(three))


def _merged_sql() -> str:
    cols = ", ".join(
        f"CASE WHEN NOT {_flat_same('t', 'b')} AND {_flat_same('o', 'b')} THEN t_{c} ELSE o_{c} END AS {c}"
        for c in MEASURE_COLUMNS
    )
    present = f"CASE WHEN NOT {_flat_same('t', 'b')} AND {_flat_same('o', 'b')} THEN t_sym ELSE o_sym END"
    return KEYED_THREE_SQL + f""",
merged AS (SELECT kdate AS trade_date, {cols}, ksym AS symbol, {present} AS present_sym FROM j)"""


PROMOTION_AUDIT_SQL = _merged_sql() + """
SELECT * FROM (VALUES ('high_below_low'), ('close_outside_range'), ('nonpositive_price'), ('negative_volume'), ('missing_close')) AS c(check_name)
JOIN (
  SELECT 'high_below_low' AS check_name, count(*) FILTER (WHERE high < low) AS violations FROM merged WHERE present_sym IS NOT NULL
  UNION ALL SELECT 'close_outside_range', count(*) FILTER (WHERE close > high OR close < low) FROM merged WHERE present_sym IS NOT NULL
  UNION ALL SELECT 'nonpositive_price', count(*) FILTER (WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) FROM merged WHERE present_sym IS NOT NULL
  UNION ALL SELECT 'negative_volume', count(*) FILTER (WHERE volume < 0) FROM merged WHERE present_sym IS NOT NULL
  UNION ALL SELECT 'missing_close', count(*) FILTER (WHERE close IS NULL OR isnan([close][1])) FROM merged WHERE present_sym IS NOT NULL
) v USING (check_name)"""

PROMOTION_AUDIT_SQL = PROMOTION_AUDIT_SQL.replace("SELECT * FROM (VALUES", "SELECT check_name, violations, violations = 0 AS passed FROM (VALUES")


@dataclass
class Promotion:
    """What came of a promotion: the new version, None if an audit check failed, and the conflicting keys."""

    version: int | None
    conflicts: DataFrame


def promote(lake: Lake, store: VersionStore) -> Promotion:
    """Merge dev into main in ``store``, only if every audit check passes on the merged state.

    On success the merge changes are committed on main with dev's head as the merged version
    and the ref moves; on failure nothing is committed. Conflicting keys keep main's rows and
    are reported either way.
    """
    three, _, theirs_head = three_states(lake)
    # Only what dev changed and main's own rows that fail a check matter from here on, so just these are kept.
    fails = F.expr(" OR ".join(f"coalesce({check}, false)" for check in AUDIT_CHECKS.values()))
    flat = three.withColumns({c: F.col(f"ours.{c}") for c in MEASURE_COLUMNS})
    path = scratch_path(lake.spark, "promotion")
    flat.where(~V.same_side("theirs", "base") | (V.present("ours") & fails)).select(*three.columns).write.parquet(path)
    three = lake.spark.read.parquet(path)
    passed = audit(V.merged_state(three)).where(~F.col("passed")).isEmpty()
    changes, conflicts = V.merge(three, F.lit(None))
    version = store.commit(changes.drop("_version"), "main", "merge dev into main", merged_version=theirs_head) if passed else None
    return Promotion(version, conflicts)


def promote_branch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Promote dev to main if the merged state passes its audit; main's state afterwards."""
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "promote_branch")
    promote(lake, store)
    head = V.resolve_ref(store.refs(), "main")
    anc = V.ancestors(store.commits(), _start(spark, "main", head))
    return V.states(store.changes(), anc).select(*BAR_COLUMNS)


def merged_ours(three: DataFrame) -> DataFrame:
    return (
        three.where(V.present("ours"))
        .select(*BAR_KEY, *[F.col(f"ours.{c}").alias(c) for c in MEASURE_COLUMNS])
        .select(*BAR_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Loading into a branch


def branch_changes(lake: Lake, branch: str = "dev") -> DataFrame:
    """Upserts for a new commit on ``branch``: its requests' keys that its state lacks.

    The branch state is computed like any read; its keys are anti-joined from the
    normalized batch, which keeps each key's earliest request.
    """
    valid = req_ops.valid_requests(lake.requests, [branch])
    bars = normalize.on_request_date(normalize.conforming_bars(lake.responses, valid, lake.listings))
    bars = bars.select("request_id", "requested_at", *BAR_COLUMNS)
    state = ref_state(lake, branch, "branch")
    new = guards.skip_existing(bars, state)
    return new.select(*BAR_COLUMNS, F.lit(V.UPSERT).alias("_op"))


def branch_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the dev-aimed requests as one new commit on dev; the changes it wrote.

    The commit's parent is dev's old head and the dev ref moves to it; main is untouched.
    """
    lake = Lake(spark, lake_dir)
    store = staged_store(lake, "branch_ingest")
    version = store.commit(branch_changes(lake, "dev"), "dev", "load requests aimed at dev")
    return store.committed(version).select(*CHANGE_COLUMNS)


PROMOTE_BRANCH_SQL = _merged_sql() + """,
bad AS (
  SELECT count(*) AS n FROM merged
  WHERE present_sym IS NOT NULL
    AND (high < low OR close > high OR close < low OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
         OR volume < 0 OR close IS NULL OR isnan([close][1])))
SELECT trade_date, open, high, low, close, adj_close, volume, symbol
FROM merged, bad WHERE present_sym IS NOT NULL AND bad.n = 0
UNION ALL
SELECT kdate, o_open, o_high, o_low, o_close, o_adj_close, o_volume, ksym
FROM j, bad WHERE o_sym IS NOT NULL AND bad.n > 0"""


BRANCH_INGEST_SQL = _recursive(
    PARSED_REQUESTS_CTE,
    "dev_valid AS (SELECT * FROM valid WHERE ref = 'dev')",
    classified("dev_valid"),
    "starts AS (SELECT name, version FROM table_refs WHERE name = 'dev' AND kind = 'branch')",
    ANCESTRY_SQL,
    STATES_SQL,
    """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY requested_at, request_id) AS rn
  FROM ok WHERE trade_date = date)""",
) + f"""
SELECT {BAR_SELECT}, (SELECT max(version) + 1 FROM table_commits) AS _version, 'upsert' AS _op
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM states s WHERE s.symbol = r.symbol AND s.trade_date = r.trade_date)"""
