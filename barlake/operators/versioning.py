"""Dataset versioning as queries over three ordinary DataFrames.

* ``changes``: the payload columns, ``_version`` and ``_op`` (``upsert`` or ``delete``);
* ``commits``: ``version, parent_version, merged_version, branch, committed_at, message``;
* ``refs``: ``name, kind, version``.

The state at a version is the newest change per key among the version and its
``parent_version`` ancestors, without deletes. Versions grow across branches, so a plain
``_version <= v`` filter would leak other branches' commits: ancestry is walked instead.

Ancestry is found in strides: one table lists the next sixteen parents of every commit, the next
one every sixteenth parent, then every 256th, so a history ``d`` commits deep takes about ``log16(d)``
small tables. The ancestors of all refs then come from one join with each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import same_value
from barlake.schema import BAR_KEY, MEASURE_COLUMNS
from barlake.session import checkpoint_dir, scratch_path

UPSERT = "upsert"
DELETE = "delete"
# Ancestor sets up to this many rows (a name and a number each, about 10 MB) are broadcast to
# the change scan; larger ones shuffle.
BROADCAST_ROWS = 200_000


def _fix(df: DataFrame) -> DataFrame:
    """Write a small intermediate to the shared checkpoint folder and read it back, cutting its lineage.

    Its size is then known, so that it is broadcast to the joins that follow if it is small enough.
    """
    path = scratch_path(df.sparkSession, "history")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _next_parents(links: DataFrame) -> DataFrame:
    """``v, path``: the up to sixteen versions that follow ``v`` when links (``v, j``) are followed."""
    paths = links.select("v", F.array("j").alias("path"))
    for _ in range(4):
        further = paths.select(F.col("v").alias("last"), F.col("path").alias("more"))
        joined = paths.join(further, F.element_at("path", -1) == F.col("last"), "left")
        paths = joined.select("v", F.concat("path", F.coalesce("more", F.array().cast("array<bigint>"))).alias("path"))
    return paths


def _parent_paths(commits: DataFrame) -> list[DataFrame]:
    """Tables of the next sixteen parents of every commit, then of every sixteenth parent, every 256th, and so on."""
    links = commits.where(F.col("parent_version").isNotNull()).select(F.col("version").alias("v"), F.col("parent_version").alias("j"))
    levels: list[DataFrame] = []
    most = None
    while True:
        levels.append(_fix(_next_parents(links)))
        size = levels[-1].agg(F.count("*").alias("links"), F.count_if(F.size("path") == 16).alias("full")).first()
        most = most or size["links"]
        # No chain is longer than there are links; one that seems to be runs in a loop.
        if not size["full"] or 16 ** len(levels) > most:
            return levels
        links = levels[-1].where(F.size("path") == 16).select("v", F.element_at("path", -1).alias("j"))


def _follow_parents(levels: list[DataFrame], found: DataFrame) -> DataFrame:
    """``found`` (``name, version, depth``) with every version on the parent chains behind it, at its smallest depth."""
    for step, level in reversed([(16**i, level) for i, level in enumerate(levels)]):
        ahead = found.join(level, F.col("version") == F.col("v"), "left")
        stops = F.concat(F.array("version"), F.coalesce("path", F.array().cast("array<bigint>")))
        found = ahead.select("name", "depth", F.posexplode(stops).alias("hops", "version")).select(
            "name", "version", (F.col("depth") + F.col("hops") * step).alias("depth")
        )
    return _nearest(found)


def _nearest(found: DataFrame) -> DataFrame:
    return _fix(found.groupBy("name", "version").agg(F.min("depth").alias("depth")))


def ancestors(commits: DataFrame, starts: DataFrame, follow_merges: bool = False) -> DataFrame:
    """``name, version, depth`` for every version reachable from each start (``name, version``).

    Links are followed to ``parent_version`` and, with ``follow_merges``, also to
    ``merged_version``; ``depth`` is the smallest number of links, 0 for the start itself. A
    parent that has no commit row is an ancestor without ancestors of its own, and so is a
    start without one. In a damaged history whose links loop, each version appears once.
    """
    levels = _parent_paths(commits)
    found = _follow_parents(levels, starts.select("name", "version", F.lit(0).alias("depth")))
    if not follow_merges:
        return found
    merges = commits.where(F.col("merged_version").isNotNull()).select("version", "merged_version")
    while True:
        side = found.join(merges, "version").select("name", F.col("merged_version").alias("version"), (F.col("depth") + 1).alias("depth"))
        side = side.groupBy("name", "version").agg(F.min("depth").alias("depth"))
        nearer = side.join(found.withColumnRenamed("depth", "known"), ["name", "version"], "left")
        nearer = _fix(nearer.where("known is null or depth < known").select("name", "version", "depth"))
        if nearer.isEmpty():
            return found
        found = _nearest(found.unionByName(_follow_parents(levels, nearer)))


def ref_starts(refs: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``name, version`` of the given refs (all refs by default)."""
    r = refs.select("name", "version")
    return r.where(F.col("name").isin(names)) if names else r


def changes_at(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """The changes of the versions in ``versions``, with its other columns.

    The lowest and highest version limit the change scan, which prunes a log partitioned by
    version. The set itself is small (refs times history depth) and is broadcast after a check
    of its size.
    """
    size = versions.agg(F.count("*").alias("rows"), F.min("_version").alias("low"), F.max("_version").alias("high")).first()
    if size["rows"] <= BROADCAST_ROWS:
        versions = F.broadcast(versions)
    return changes.where(F.col("_version").between(F.lit(size["low"]), F.lit(size["high"]))).join(versions, "_version")


def states(
    changes: DataFrame,
    ancestors: DataFrame,
    keys: list[str] = BAR_KEY,
    keep_deletes: bool = False,
) -> DataFrame:
    """The state of each ``name`` in ``ancestors`` (``name, version``): newest change per key.

    A partially aggregated ``max`` over ``(_version, payload)`` shrinks repeated keys before
    the shuffle. To compare a few states key by key, use ``side_by_side``.
    """
    visible = changes_at(changes, ancestors.select("name", F.col("version").alias("_version")).distinct())
    payload = [c for c in changes.columns if c not in keys]
    newest = visible.groupBy("name", *keys).agg(
        F.max(F.struct(F.col("_version"), *[F.col(c).alias(f"_p_{c}") for c in payload if c != "_version"])).alias("_n")
    )
    out = newest.select("name", *keys, F.col("_n._version").alias("_version"),
                        *[F.col(f"_n._p_{c}").alias(c) for c in payload if c != "_version"])
    return out if keep_deletes else out.where(F.col("_op") != DELETE)


def current_for(changes: DataFrame, ancestors: DataFrame, names: list[str], keys: list[str] = BAR_KEY) -> tuple[DataFrame, list[str]]:
    """The changes with the names for which each is the newest of its key, as bits of the returned mask columns.

    Bit ``i % 64`` of mask ``i // 64`` stands for ``names[i]``. A change counts for a name that sees its version and
    no newer one of the same key, so one scan of the log and one shuffle serve any number of names.
    """
    masks = [f"_current_{i}" for i in range(-(-len(names) // 64))]
    places = changes.sparkSession.createDataFrame([(name, i // 64, i % 64) for i, name in enumerate(names)], "name string, word int, bit int")
    seen = ancestors.select("name", "version").join(F.broadcast(places), "name").groupBy(F.col("version").alias("_version"))
    bit = F.expr("shiftleft(1L, bit)")
    seen = _fix(seen.agg(*[F.coalesce(F.bit_or(F.when(F.col("word") == i, bit)), F.lit(0).cast("long")).alias(m) for i, m in enumerate(masks)]))
    newer = Window.partitionBy(*keys).orderBy(F.desc("_version")).rowsBetween(Window.unboundedPreceding, -1)
    hidden = {m: F.col(m).bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(m).over(newer), F.lit(0).cast("long")))) for m in masks}
    return changes_at(changes, seen).withColumns(hidden), masks


def side_by_side(
    changes: DataFrame, ancestors: DataFrame, names: dict[str, str], keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS
) -> DataFrame:
    """A few states next to each other: per key one packed struct for each, null where it is absent.

    ``names`` gives for each new column the ``name`` in ``ancestors`` whose state it holds. Every
    change is marked with the states that can see it, and each state keeps the newest of those,
    so one scan of the log and one shuffle serve them all. Keys in none of the states are left out.
    """
    seen = ancestors.where(F.col("name").isin(*names.values())).groupBy(F.col("version").alias("_version"))
    checkpoint_dir(changes.sparkSession)
    seen = seen.agg(*[F.max(F.col("name") == name).alias(f"_in_{side}") for side, name in names.items()]).checkpoint()
    row = F.struct("_version", *[c for c in changes.columns if c not in keys and c != "_version"])
    newest = changes_at(changes, seen).groupBy(*keys).agg(*[F.max(F.when(F.col(f"_in_{side}"), row)).alias(side) for side in names])
    sides = [
        F.when(F.col(f"{side}._op") != DELETE, F.struct(F.lit(True).alias("present"), *[F.col(f"{side}.{c}").alias(c) for c in cols])).alias(side)
        for side in names
    ]
    return newest.select(*keys, *sides).where(F.coalesce(*[F.col(f"{side}.present") for side in names]))


def all_same(pairs: list[tuple[Column, Column]]) -> Column:
    """Every pair equal, null equal to null and NaN to NaN."""
    return reduce(lambda a, b: a & b, [same_value(a, b) for a, b in pairs])


def rows_equal(left: str, right: str, cols: list[str] = MEASURE_COLUMNS) -> Column:
    """All ``cols`` equal between two struct columns, null equal to null and NaN to NaN."""
    return all_same([(F.col(f"{left}.{c}"), F.col(f"{right}.{c}")) for c in cols])


def packed(df: DataFrame, name: str, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Key columns plus one struct ``name`` of the measures and a presence flag."""
    return df.select(*keys, F.struct(F.lit(True).alias("present"), *cols).alias(name))


def present(side: str) -> Column:
    return F.coalesce(F.col(f"{side}.present"), F.lit(False))


def same_side(a: str, b: str, cols: list[str] = MEASURE_COLUMNS) -> Column:
    """Two sides equal, absence counting as a value."""
    both = present(a) & present(b) & rows_equal(a, b, cols)
    neither = ~present(a) & ~present(b)
    return both | neither


def diff(before: DataFrame, after: DataFrame, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Keys inserted, updated or deleted from ``before`` to ``after``, with the after measures."""
    return changed_keys(packed(before, "before", keys, cols).join(packed(after, "after", keys, cols), keys, "full_outer"), keys, cols)


def changed_keys(both: DataFrame, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """``diff`` of two states that already stand side by side as ``before`` and ``after``."""
    change = (
        F.when(~present("before"), F.lit("inserted"))
        .when(~present("after"), F.lit("deleted"))
        .when(~rows_equal("after", "before", cols), F.lit("updated"))
    )
    return both.select(*keys, change.alias("change"), *[F.col(f"after.{c}").alias(c) for c in cols]).where(
        F.col("change").isNotNull()
    )


def multiset_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose count differs between two unkeyed tables: side and count difference.

    Both sides are first counted per distinct row (grouping treats nulls and NaN as
    equal), then joined null-safely on every column.
    """
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    a = after.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cond = reduce(lambda x, y: x & y, [b[c].eqNullSafe(a[c]) for c in cols])
    j = b.join(a, cond, "full_outer")
    vals = [F.coalesce(b[c], a[c]).alias(c) for c in cols]
    d = F.coalesce(F.col("_nb"), F.lit(0)) - F.coalesce(F.col("_na"), F.lit(0))
    out = j.select(*vals, d.alias("_d")).where(F.col("_d") != 0)
    return out.select(
        *cols,
        F.when(F.col("_d") > 0, F.lit("removed")).otherwise(F.lit("added")).alias("side"),
        F.abs(F.col("_d")).cast("bigint").alias("copies"),
    )


def three_way(base: DataFrame, ours: DataFrame, theirs: DataFrame, keys: list[str] = BAR_KEY,
              cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Per key in any of the three states: the packed base, ours and theirs rows."""
    return (
        packed(base, "base", keys, cols)
        .join(packed(ours, "ours", keys, cols), keys, "full_outer")
        .join(packed(theirs, "theirs", keys, cols), keys, "full_outer")
    )


def change_kind(side: str) -> Column:
    """How a side changed relative to base: inserted, updated or deleted."""
    return (
        F.when(~present("base") & present(side), F.lit("inserted"))
        .when(present("base") & ~present(side), F.lit("deleted"))
        .otherwise(F.lit("updated"))
    )


def merge(three: DataFrame, version: Column, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS):
    """Merge theirs into ours: the changes ours must commit, and the conflicting keys.

    A key takes theirs when theirs differs from base and ours does not. When both differ
    from base and from each other it is a conflict and gets no change.
    """
    theirs_moved = ~same_side("theirs", "base", cols)
    ours_moved = ~same_side("ours", "base", cols)
    take = three.where(theirs_moved & ~ours_moved)
    changes = take.select(
        *keys,
        *[F.when(present("theirs"), F.col(f"theirs.{c}")).alias(c) for c in cols],
        version.alias("_version"),
        F.when(present("theirs"), F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("_op"),
    )
    conflicts = three.where(theirs_moved & ours_moved & ~same_side("ours", "theirs", cols)).select(
        *keys, change_kind("ours").alias("ours_change"), change_kind("theirs").alias("theirs_change")
    )
    return changes, conflicts


def merged_state(three: DataFrame, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Ours with theirs' non-conflicting changes applied; conflicts keep ours."""
    take_theirs = ~same_side("theirs", "base", cols) & same_side("ours", "base", cols)
    side = F.when(take_theirs, F.col("theirs")).otherwise(F.col("ours"))
    return (
        three.select(*keys, side.alias("m"))
        .where(F.coalesce(F.col("m.present"), F.lit(False)))
        .select(*keys, *[F.col(f"m.{c}").alias(c) for c in cols])
    )


def restore(current: DataFrame, target: DataFrame, version: Column, keys: list[str] = BAR_KEY,
            cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """Changes that turn ``current`` into ``target``: upserts of target rows, deletes of extras."""
    both = packed(current, "before", keys, cols).join(packed(target, "after", keys, cols), keys, "full_outer")
    return restoring_changes(both, version, keys, cols)


def restoring_changes(both: DataFrame, version: Column, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """``restore`` for two states that already stand side by side: from ``before`` to ``after``."""
    return both.where(~same_side("before", "after", cols)).select(
        *keys,
        *[F.when(present("after"), F.col(f"after.{c}")).alias(c) for c in cols],
        version.alias("_version"),
        F.when(present("after"), F.lit(UPSERT)).otherwise(F.lit(DELETE)).alias("_op"),
    )


def row_hash(cols: list[str], seed_a: int = 17, seed_b: int = 31) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row, with null flags so nulls cannot shift places."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed_a), *parts), F.xxhash64(F.lit(seed_b), *parts)


def _digest(rows: Column, sum_a: Column, sum_b: Column) -> Column:
    return F.sha2(F.concat_ws(":", rows.cast("string"), sum_a.cast("string"), sum_b.cast("string")), 256)


def _hash_sums(cols: list[str]) -> list[Column]:
    """Row count and two exact sums of row hashes; as DECIMAL(38,0) they never overflow and do not depend on order."""
    h1, h2 = row_hash(cols)
    return [F.count(F.lit(1)).alias("rows"), F.sum(h1.cast("decimal(38,0)")).alias("_s1"), F.sum(h2.cast("decimal(38,0)")).alias("_s2")]


def fingerprint(state: DataFrame, group: list[str], cols: list[str]) -> DataFrame:
    """Order-independent content fingerprint per group: row count and a digest of the hash sums."""
    return state.groupBy(*group).agg(*_hash_sums(cols)).select(*group, "rows", _digest(F.col("rows"), F.col("_s1"), F.col("_s2")).alias("fingerprint"))


def ref_fingerprints(changes: DataFrame, ancestors: DataFrame, names: list[str], cols: list[str], keys: list[str] = BAR_KEY) -> DataFrame:
    """``fingerprint`` of the states of many refs at once: ``name, rows, fingerprint``, without refs whose state is empty.

    Rows are summed up once for each set of refs that share them, and the few sums are then added up for every ref.
    """
    current, masks = current_for(changes, ancestors, names, keys)
    sums = current.where(F.col("_op") != DELETE).groupBy(*masks).agg(*_hash_sums(cols))
    place = F.explode(F.sequence(F.lit(0), F.lit(64 * len(masks) - 1))).alias("place")
    shared = sums.select("*", F.array(*masks).alias("masks"), place).where("(masks[int(place div 64)] & shiftleft(1L, place % 64)) != 0")
    places = changes.sparkSession.createDataFrame(list(enumerate(names)), "place int, name string")
    held = shared.join(places, "place")
    total = held.groupBy("name").agg(F.sum("rows").alias("rows"), F.sum("_s1").cast("decimal(38,0)").alias("_s1"), F.sum("_s2").cast("decimal(38,0)").alias("_s2"))
    return total.select("name", "rows", _digest(F.col("rows"), F.col("_s1"), F.col("_s2")).alias("fingerprint"))


def next_version(commits: DataFrame) -> int:
    """One above the highest commit version: the number a new commit takes."""
    top = commits.agg(F.max("version").alias("v")).first()["v"]
    return 1 if top is None else int(top) + 1


def resolve_ref(refs: DataFrame, name: str, kind: str | None = None) -> int:
    """The version a ref points to; an unknown ref is an error."""
    r = refs.where(F.col("name") == name)
    if kind is not None:
        r = r.where(F.col("kind") == kind)
    row = r.select("version").limit(2).collect()
    if len(row) != 1:
        raise ValueError(f"ref {name!r} not found" if not row else f"ref {name!r} is ambiguous")
    return int(row[0]["version"])


def version_at_time(commits: DataFrame, chain: DataFrame, at) -> int:
    """The chain's version with the latest ``committed_at`` at or before ``at``.

    ``chain`` is an ancestor set (``version``) of a branch head. A time before the
    branch's first commit is an error.
    """
    return at_time(commits, chain.select("version", F.lit(0).alias("depth")), at)[0]


def at_time(commits: DataFrame, chain: DataFrame, at) -> tuple[int, int]:
    """``version_at_time`` with the version's ``depth`` in the chain; what lies deeper is its own history."""
    c = chain.select("version", "depth").join(commits.select("version", "committed_at"), "version")
    hit = c.where(F.col("committed_at") <= F.lit(at)).agg(F.max(F.struct("committed_at", "version", "depth")).alias("m")).first()["m"]
    if hit is None:
        raise ValueError(f"no commit at or before {at}")
    return int(hit["version"]), int(hit["depth"])


def expired_changes(changes: DataFrame, commits: DataFrame, kept: DataFrame, keys: list[str] = BAR_KEY) -> DataFrame:
    """The changes that no version in ``kept`` (``version``) reads any more.

    A kept version whose parent is kept too reads what its parent does, but for its own changes. So
    those of kept versions all stay, and only the first kept ones of each line of history are looked at.
    """
    kept = _fix(kept.select("version").distinct())
    inside = commits.join(kept.select(F.col("version").alias("parent_version")), "parent_version", "left_semi").select("version")
    first = kept.join(inside, "version", "left_anti").select(F.col("version").cast("string").alias("name"), "version")
    names = [r["name"] for r in first.select("name").collect()]
    own = kept.select(F.col("version").alias("_version"))
    old = changes.join(own, "_version", "left_anti")
    if not names:
        return old.select(*changes.columns)
    marked, masks = current_for(changes, ancestors(commits, first), names, keys)
    needed = marked.where(reduce(lambda a, b: a | b, [F.col(m) != 0 for m in masks])).select(*keys, "_version")
    return old.join(needed, [*keys, "_version"], "left_anti").select(*changes.columns)


def origins(state: DataFrame, changes: DataFrame, commits: DataFrame, keys: list[str] = BAR_KEY, cols: list[str] = MEASURE_COLUMNS) -> DataFrame:
    """For each row of a state (with its ``_version``), the version that first brought its values: ``main_version, origin_version``.

    A row that a merge brought is followed to the newest change of its key in the merged history, if that is
    an upsert with the same values, and on from there through earlier merges. Only rows that still stand
    at a merge are looked up again.
    """
    merges = commits.where(F.col("merged_version").isNotNull()).select("version", "merged_version")
    behind = ancestors(commits, merges.select(F.col("version").cast("string").alias("name"), F.col("merged_version").alias("version")))
    behind = behind.select(F.col("name").cast("long").alias("_at"), F.col("version").alias("_version"))
    values = F.struct(*cols)
    rows = state.select(*keys, F.col("_version").alias("main_version"), F.col("_version").alias("_at"), values.alias("_row"))
    at_merge = merges.select(F.col("version").alias("_at"))
    done = rows.join(at_merge, "_at", "left_anti")
    settled = [done]
    waiting = _fix(rows.join(at_merge, "_at", "left_semi"))
    log = changes.select(*keys, "_version", "_op", values.alias("_values"))
    while not waiting.isEmpty():
        earlier = waiting.select(*keys, "_at").join(log, keys).where(F.col("_version") < F.col("_at")).join(behind, ["_at", "_version"])
        newest = earlier.groupBy(*keys).agg(F.max(F.struct("_version", "_op", "_values")).alias("_from"))
        same = (F.col("_from._op") == UPSERT) & all_same([(F.col(f"_from._values.{c}"), F.col(f"_row.{c}")) for c in cols])
        moved = _fix(waiting.join(newest, keys, "left").withColumn("_moves", F.coalesce(same, F.lit(False))).withColumn(
            "_at", F.when(F.col("_moves"), F.col("_from._version")).otherwise(F.col("_at"))
        ).drop("_from"))
        still = moved.where("_moves").drop("_moves")
        settled += [moved.where("not _moves").drop("_moves"), still.join(at_merge, "_at", "left_anti")]
        waiting = still.join(at_merge, "_at", "left_semi")
    whole = reduce(DataFrame.unionByName, settled)
    return whole.select(*keys, "main_version", F.col("_at").alias("origin_version"))
