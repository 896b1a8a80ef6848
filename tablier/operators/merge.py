"""Keyed merges into stored tables (upserts).

A merge never deletes: stored rows whose key the source lacks stay as they
are. Keys match NULL-safely, so a rerun of the same load is idempotent.

A merge is one NULL-safe full outer join on the key, planned from current
data each time: nothing is cached, so a later run sees rows that arrived since.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """NULL-safe equality of ``keys`` between two aliased sides."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def merge_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    keep_existing: Sequence[str] = (),
    guarded: Mapping[str, str] | None = None,
    insert_defaults: Mapping[str, object] | None = None,
    stamp_column: str | None = None,
    run_ts=None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``keys``; returns the whole new table.

    * Columns of the source overwrite matched rows, even with NULL.
    * ``keep_existing`` columns are written on insert only.
    * ``guarded`` maps a column to a boolean source column: the value is
      written only where that flag is true, else the stored value (or the
      insert default) stays. This updates one group of columns at a time.
    * Target columns the source lacks keep their value, or take
      ``insert_defaults`` (else NULL) on insert.
    * ``stamp_column`` is set to ``run_ts`` on every inserted or matched row.

    The output has the target's columns in the target's order.
    """
    guarded = dict(guarded or {})
    defaults = dict(insert_defaults or {})
    keys = list(keys)
    tcols = target.columns
    scols = set(source.columns)
    stamp = _ts(run_ts)

    # Both sides are aliased, so a source derived from the stored table (a
    # rerun, a chained merge) never makes the join's columns ambiguous.
    t = target.withColumn("__t", F.lit(True)).alias("__T")

    s = source.withColumn("__s", F.lit(True)).alias("__S")
    stored, loaded = F.col("__T.__t").isNotNull(), F.col("__S.__s").isNotNull()
    out = []
    for c in tcols:
        old, kind = F.col(f"__T.{c}"), target.schema[c].dataType
        default = F.lit(defaults.get(c)).cast(kind)
        if c == stamp_column:
            value = F.when(loaded, stamp).otherwise(old)
        elif c not in scols:
            value = F.when(stored, old).otherwise(default)
        elif c in keep_existing:
            value = F.when(stored, old).otherwise(F.col(f"__S.{c}"))
        elif c in guarded:
            value = F.when(loaded & F.col(f"__S.{guarded[c]}"), F.col(f"__S.{c}")).when(stored, old).otherwise(default)
        else:
            value = F.when(loaded, F.col(f"__S.{c}")).otherwise(old)
        out.append(value.cast(kind).alias(c))
    return t.join(s, _key_condition("__T", "__S", keys), "full_outer").select(*out)


def _ts(run_ts) -> Column:
    if run_ts is None:
        return F.localtimestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts).cast("timestamp_ntz")


def stamp(df: DataFrame, columns: Sequence[str], run_ts=None) -> DataFrame:
    """Set audit columns to the run time (``now`` unless ``run_ts`` is given)."""
    ts = _ts(run_ts)
    for c in columns:
        df = df.withColumn(c, ts)
    return df
