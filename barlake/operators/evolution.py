"""Schema evolution: read files written under older schemas in the current one.

Each generation is mapped by name: renamed columns are renamed, narrower types widened,
absent columns filled with typed nulls; generations are then unioned by name. Values are
never guessed, and a column that would have to narrow is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Widenings that lose nothing: source type, then the types it may become.
WIDENINGS = {
    T.ByteType(): (T.ShortType(), T.IntegerType(), T.LongType()),
    T.ShortType(): (T.IntegerType(), T.LongType()),
    T.IntegerType(): (T.LongType(),),
    T.FloatType(): (T.DoubleType(),),
}


def classify_change(source: T.DataType | None, target: T.DataType | None, renamed: bool) -> str:
    """``keep``, ``rename``, ``widen``, ``add`` or ``drop``; raises on a narrowing or other change."""
    if target is None:
        return "drop"
    if source is None:
        return "add"
    if source == target:
        return "rename" if renamed else "keep"
    if target in WIDENINGS.get(source, ()):
        return "widen"
    raise TypeError(f"cannot change {source.simpleString()} to {target.simpleString()}")


def schema_changes(source: T.StructType, target: T.StructType, renames: dict[str, str] | None = None) -> list[dict]:
    """Per target column: where it comes from and how, plus ``drop`` rows for unused sources.

    A narrowing (for example BIGINT to INT) is an error naming the column, and so is a rename
    onto a column that the source has as well.
    """
    renames = renames or {}
    by_target: dict[str, T.StructField] = {}
    for f in source.fields:
        name = renames.get(f.name, f.name)
        if name in by_target:
            raise ValueError(f"columns {by_target[name].name} and {f.name} would both become {name}")
        by_target[name] = f
    rows = []
    for t in target.fields:
        s = by_target.get(t.name)
        try:
            action = classify_change(s.dataType if s else None, t.dataType, bool(s) and s.name != t.name)
        except TypeError as e:
            raise TypeError(f"column {t.name}: {e}") from None
        rows.append(
            {
                "column_name": t.name,
                "source_name": s.name if s else None,
                "source_type": s.dataType.simpleString() if s else None,
                "target_type": t.dataType.simpleString(),
                "action": action,
            }
        )
    target_names = {t.name for t in target.fields}
    for name, s in by_target.items():
        if name not in target_names:
            rows.append(
                {"column_name": s.name, "source_name": s.name, "source_type": s.dataType.simpleString(),
                 "target_type": None, "action": "drop"}
            )
    return rows


def conform_generation(df: DataFrame, target: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """One generation read in the target schema: renamed, widened, missing columns null."""
    changes = schema_changes(df.schema, target, renames)
    by_col = {c["column_name"]: c for c in changes if c["action"] != "drop"}
    cols = []
    for t in target.fields:
        c = by_col[t.name]
        if c["source_name"] is None:
            cols.append(F.lit(None).cast(t.dataType).alias(t.name))
        else:
            cols.append(F.col(f"`{c['source_name']}`").cast(t.dataType).alias(t.name))
    return df.select(*cols)


def evolve(generations: list[DataFrame], target: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """All generations in the target schema, unioned by name; repeats kept. No shuffle."""
    parts = [conform_generation(g, target, renames) for g in generations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
