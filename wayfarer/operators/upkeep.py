"""Table upkeep: schema conformance, idempotent upserts, merges, purges, key checks.

Plain Parquet has no MERGE or DELETE, so every update returns the new table
as a DataFrame; the caller writes it to a new location.  Each operator is a
fixed number of shuffles on the table key (dedupe + anti-join + union).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.text import strip_ws

#: Text that is taken as a number or a time. Casts alone accept more, such as 1d or a bare 12:30.
NUMBER_TEXT = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2}"


def converted(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """A value in another type; null where that type can't express it.

    White space around text is ignored. A number is only changed into an equal one.
    """
    if have == want:
        return value
    if isinstance(have, T.StringType) and isinstance(want, (T.NumericType, T.TimestampType)):
        text = strip_ws(value)
        if isinstance(want, T.TimestampType):
            return F.when(text.rlike(TIME_TEXT), text).try_cast(want)
        have = T.DecimalType(38, 9) if isinstance(want, (T.IntegralType, T.DecimalType)) else T.DoubleType()
        value = F.when(text.rlike(NUMBER_TEXT), text).try_cast(have)
    cast = value.try_cast(want)
    if isinstance(have, T.NumericType) and isinstance(want, (T.IntegralType, T.DecimalType)):
        return F.when(cast == value, cast)
    return cast


def conform_schema(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed nulls (or a default),
    present ones are converted; extra columns are dropped.  Older table versions that
    lack later nullable columns therefore read as the current version."""
    defaults = defaults or {}
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = converted(F.col(f.name), have[f.name], f.dataType)
            if f.name in defaults:
                c = F.coalesce(c, defaults[f.name])
        else:
            c = defaults.get(f.name, F.lit(None)).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def conformance(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """What :func:`conform_schema` does to each column of a table, counted in one aggregation.

    ``rejected`` counts values that the new type can't express, ``defaulted`` nulls that
    got a default and ``nulls`` those left. ``lowest`` and ``highest`` are the new column's
    extremes, times in seconds since 1970; text and booleans have none.
    """
    have, found = {f.name: f.dataType for f in df.schema.fields}, []
    for f in schema.fields:
        default = (defaults or {}).get(f.name, F.lit(None)).cast(f.dataType)
        old = F.col(f.name) if f.name in have else F.lit(None)
        value = converted(old, have[f.name], f.dataType) if f.name in have else old.cast(f.dataType)
        final = F.coalesce(value, default)
        number = F.lit(None).cast("double")
        if isinstance(f.dataType, T.TimestampType):
            number = F.unix_micros(final) / 1_000_000
        elif isinstance(f.dataType, T.NumericType):
            number = final.cast("double")
        number = F.when(~F.isnan(number), number)
        change = "added" if f.name not in have else "kept" if have[f.name] == f.dataType else "cast"
        found.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(change).alias("change"), F.count(F.lit(1)).alias("rows"),
            F.count_if(old.isNotNull() & value.isNull()).alias("rejected"),
            F.count_if(value.isNull() & final.isNotNull()).alias("defaulted"),
            F.count_if(final.isNull()).alias("nulls"), F.min(number).alias("lowest"), F.max(number).alias("highest")))
    return df.agg(F.array(*found).alias("columns")).select(F.inline("columns"))


def newest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (newest first).

    A window with ``row_number`` keeps whole rows; the key is the table's
    primary key, so each window partition holds the handful of versions of one
    key and no group grows with the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert(current: DataFrame, updates: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """Insert-or-replace by key; the last write wins.

    Stored and new rows are unioned and reduced to one row per key in a
    single map-side-combined aggregation: new rows beat stored ones, and among
    new rows the largest ``order_by`` (e.g. the newest landing) wins.  Exact
    repeated stored rows collapse into one, and replaying the same updates is
    a no-op.  ``order_by`` columns must be timestamps or numbers.
    """
    cols = current.columns
    others = [c for c in cols if c not in keys]
    order_by = order_by or []
    n = len(order_by)
    cur = current.select(*cols, F.struct(F.lit(0).alias("p"), *[F.lit(None).cast("double").alias(f"o{i}") for i in range(n)])
                         .alias("_ord"))
    upd = updates.select(*cols, F.struct(F.lit(1).alias("p"), *[o.cast("double").alias(f"o{i}") for i, o in enumerate(order_by)])
                         .alias("_ord"))
    u = cur.unionByName(upd)
    # The row's own values end the ordering so that equal keys resolve deterministically.
    order = F.struct("_ord", *[F.col(c) for c in others]) if others else F.col("_ord")
    g = u.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_r")) if others else u.select(*keys).distinct()
    if not others:
        return g.select(*cols)
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*cols)


def merge_columns(current: DataFrame, updates: DataFrame, keys: list[str], columns: list[str],
                  insert: bool = True) -> DataFrame:
    """Change only ``columns`` of matched rows (a null update does overwrite);
    unmatched update keys are inserted with the other columns null when ``insert``."""
    cols = current.columns
    upd = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_m", F.lit(True))
    how = "full" if insert else "left"
    j = current.withColumn("_cur", F.lit(True)).join(upd, on=keys, how=how)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("_m"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def replace_children(current: DataFrame, new_rows: DataFrame, group_col: str,
                     refreshed: DataFrame) -> DataFrame:
    """Replace every stored row of each refreshed group by the new rows of that group.

    ``refreshed`` holds the distinct group keys whose new set is authoritative.
    """
    kept = current.join(refreshed.select(group_col).distinct(), on=group_col, how="left_anti")
    fresh = new_rows.join(refreshed.select(group_col).distinct(), on=group_col, how="left_semi")
    return kept.unionByName(fresh.select(*current.columns))


def key_violations(tables: dict[str, DataFrame], primary_keys: dict[str, list[str]],
                   references: list[tuple[str, str, str, str]]) -> DataFrame:
    """Rows with null keys, duplicate keys and dangling references.

    ``references`` lists (child_table, child_column, parent_table, parent_column).
    Output: table_name, rule, key_text, rows.
    """
    parts = []
    for name, keys in primary_keys.items():
        if name not in tables:
            continue
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        nulls = (df.filter(any_null).groupBy(key_text.alias("key_text")).agg(F.count("*").alias("rows"))
                 .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"), "key_text", "rows"))
        dups = (df.filter(~any_null).groupBy(*keys).agg(F.count("*").alias("rows")).filter("rows >= 2")
                .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                        key_text.alias("key_text"), "rows"))
        parts += [nulls, dups]
    for child, ccol, parent, pcol in references:
        if child not in tables or parent not in tables:
            continue
        c = tables[child].filter(F.col(ccol).isNotNull())
        p = tables[parent].select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull()).distinct()
        orphans = (c.join(p, on=ccol, how="left_anti").groupBy(F.col(ccol).cast("string").alias("key_text"))
                   .agg(F.count("*").alias("rows"))
                   .select(F.lit(child).alias("table_name"), F.lit(f"orphan:{ccol}").alias("rule"), "key_text", "rows"))
        parts.append(orphans)
    return reduce(DataFrame.unionByName, parts)
