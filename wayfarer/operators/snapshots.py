"""Snapshot lookups over time-stamped feeds: latest per key, as-of and nearest-in-time joins.

Spark has no native as-of join and an inequality join is quadratic per key,
so the joins here use the union-and-window form.  To keep one hot key (a busy
interchange can hold a tenth of all arrival rows) from landing in one task,
the window is partitioned by key *and* time bucket (a day by default).  Left
rows whose bucket has no candidate fall back to the ends of the key's other
buckets -- one row per key and bucket, so that second window stays small
whatever the volume of snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def latest_snapshot(df: DataFrame, keys: list[str], order: list[Column], as_of_col: Column | None = None,
                    ts: str = "fetched_at") -> DataFrame:
    """The newest whole row per key (largest ``order`` struct), optionally as of a time.

    A grouped ``max_by`` combines map-side, so a hot key costs one partial row
    per input partition rather than one task holding all of its rows.
    """
    if as_of_col is not None:
        df = df.filter(F.col(ts) <= as_of_col)
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def kept_latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key, to be stored and merged with each batch that lands."""
    return latest_snapshot(rows, keys, [F.col("fetched_at")])


def latest_as_of(history: DataFrame, keys: list[str], as_of_col: Column, kept: DataFrame | None = None) -> DataFrame:
    """The newest row per key at a moment, from the kept newest rows where there are any.

    A kept row is right for every moment since it was fetched. The history is read only if
    some key has a newer row than the moment, and then only for such keys.
    """
    if kept is None:
        return latest_snapshot(history, keys, [F.col("fetched_at")], as_of_col)
    later = kept.filter(F.col("fetched_at") > as_of_col).select(*keys)
    known = kept.filter(F.col("fetched_at") <= as_of_col)
    if later.isEmpty():
        return known
    older = history.select(*kept.columns).join(later, keys, "left_semi")
    return known.unionByName(latest_snapshot(older, keys, [F.col("fetched_at")], as_of_col))


def newest_by_service(arrivals: DataFrame, as_of_col: Column) -> DataFrame:
    """Per service number, the newest snapshot at any stop (ties: smaller stop code).

    Equal to taking the latest snapshot per (stop, service) and then the newest
    of those per service. The newest time of each service is found first and sent to
    every task, so that only snapshots of that time are shuffled and compared as rows.
    """
    a = arrivals.filter(F.col("fetched_at") <= as_of_col)
    newest = a.groupBy(F.col("service_no").alias("_service")).agg(F.max("fetched_at").alias("_newest"))
    a = a.join(F.broadcast(newest), F.col("service_no").eqNullSafe(F.col("_service")) & (F.col("fetched_at") == F.col("_newest")), "left_semi")
    payload = F.struct("bus_stop_code", "next_bus_mins", "next_bus2_mins", "load", "fetched_at")
    order = F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("bus_stop_code").alias("c"))
    g = a.groupBy("service_no").agg(F.min_by(payload, order).alias("_s"))
    return g.select("service_no", "_s.*")


def _prep(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, left_t: Column, right_t: Column,
          right_cols: list[str], right_order: list[Column], bucket: int):
    lt = left.select(*[F.col(k) for k in keys], F.col(left_id).alias("_lid"), left_t.alias("_t"))
    lt = lt.withColumn("_b", F.floor(F.col("_t") / bucket))
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else (not_null & cond)
    r = right if not_null is None else right.filter(not_null)
    # Only right rows whose key some left row asks for take part. The keys are stops,
    # services or areas, which are few however long the feed's history is; sent to every
    # task, they prune a snapshot table before it is shuffled.
    r = r.join(F.broadcast(lt.select(*keys).distinct()), on=keys, how="left_semi")
    order = [right_t.alias("_t")] + [o for o in right_order]
    rt = r.select(*[F.col(k) for k in keys], *order, F.struct(*[F.col(c) for c in right_cols]).alias("_r"))
    rt = rt.withColumn("_b", F.floor(F.col("_t") / bucket))
    return lt, rt


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, left_t: Column, right_t: Column,
              right_cols: list[str], direction: str = "backward", right_order: list[Column] | None = None,
              bucket: int = DAY_US, first_only: bool = False) -> DataFrame:
    """For each left row, the right row with the same keys nearest in time on one side.

    ``backward``: the newest right row with time <= the left time (inclusive).
    ``forward``: the oldest right row with time > the left time (strict).
    ``both``: both answers from the same two passes.
    ``left_t`` and ``right_t`` are integer time columns (e.g. epoch micros).
    ``right_order`` adds tie-breakers among right rows of equal time: a larger
    value wins backward, a smaller one forward.  With ``first_only``, the row with
    the smallest ``right_order`` stands for all of its time.  Null keys never match;
    there is no tolerance.  Returns (left_id, _r), or (left_id, _rb, _rf) for
    ``both``, where each is a struct of ``right_cols`` (null without a match).
    """
    right_order = right_order or []
    ro_names = [f"_o{i}" for i in range(len(right_order))]
    lt, rt = _prep(left, right, keys, left_id, left_t, right_t, right_cols,
                   [o.alias(n) for o, n in zip(right_order, ro_names)], bucket)
    want_b, want_f = direction in ("backward", "both"), direction in ("forward", "both")
    r_type, id_type = rt.schema["_r"].dataType, lt.schema["_lid"].dataType

    # Pass 1: inside the left row's own bucket.  At equal times right rows sort
    # first, which makes the backward frame inclusive and the forward one strict.
    # The bucket's last and first right rows are found on the way, so that the
    # snapshots are shuffled and sorted once.
    l1 = lt.select(*keys, "_b", "_t", F.lit(1).alias("_tag"), *[F.lit(None).alias(n) for n in ro_names],
                   "_lid", F.lit(None).cast(r_type).alias("_r"))
    r1 = rt.select(*keys, "_b", "_t", F.lit(0).alias("_tag"), *ro_names, F.lit(None).cast(id_type).alias("_lid"), "_r")
    u = l1.unionByName(r1)
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_tag", *ro_names)
    if first_only:
        repeated = (F.row_number().over(w) > 1) & F.lag("_t").over(w).eqNullSafe(F.col("_t"))
        u = u.withColumn("_again", repeated).withColumn("_r", F.when(~F.col("_again"), F.col("_r"))).drop("_again")
    # What the bucket's last row sees behind it, and its first row ahead, are the bucket's ends.
    cols, found, ends, kept = [], [], {}, F.col("_tag") == 1
    if want_b:
        cols.append(F.last("_r", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sb"))
        cols.append(F.lead("_tag").over(w).isNull().alias("_is_last"))
        found, ends["_cb"], kept = found + ["_sb"], F.when(F.col("_is_last"), F.col("_sb")), kept | F.col("_is_last")
    if want_f:
        # The next right row is looked ahead for; a frame up to the bucket's end would be read anew for every row.
        part, down = ", ".join(f"`{c}`" for c in [*keys, "_b"]), "" if first_only else " DESC"
        over = f"OVER (PARTITION BY {part} ORDER BY {', '.join(['_t', '_tag', *[n + down for n in ro_names]])})"
        wf = Window.partitionBy(*keys, "_b").orderBy("_t", "_tag", *[F.col(n) if first_only else F.col(n).desc() for n in ro_names])
        cols.append(F.expr(f"lead(_r) IGNORE NULLS {over}").alias("_sf"))
        cols.append(F.lag("_tag").over(wf).isNull().alias("_is_first"))
        found, kept = found + ["_sf"], kept | F.col("_is_first")
        ends["_cf"] = F.when(F.col("_is_first"), F.coalesce("_r", "_sf"))
    p1 = u.select(*keys, "_b", "_tag", "_lid", "_r", *cols).filter(kept)

    # Pass 2: carry in from other buckets.  Each (key, bucket) is one row with its
    # ends and the left rows that ask about it, so the window holds one row per day
    # of a key, however many snapshots that key has.
    asked = F.collect_list(F.when(F.col("_tag") == 1, F.struct("_lid", *found))).alias("_asked")
    grid = p1.groupBy(*keys, "_b").agg(asked, *[F.first(end, ignorenulls=True).alias(c) for c, end in ends.items()])
    w2 = Window.partitionBy(*keys).orderBy("_b")
    carry = []
    if want_b:
        carry.append(F.last("_cb", ignorenulls=True).over(w2.rangeBetween(Window.unboundedPreceding, -1)).alias("_kb"))
    if want_f:
        carry.append(F.first("_cf", ignorenulls=True).over(w2.rangeBetween(1, Window.unboundedFollowing)).alias("_kf"))
    j = grid.select("_asked", *carry).withColumn("_a", F.explode("_asked"))
    out = [F.col("_a._lid").alias(left_id)]
    if direction == "both":
        out += [F.coalesce("_a._sb", "_kb").alias("_rb"), F.coalesce("_a._sf", "_kf").alias("_rf")]
    elif want_b:
        out.append(F.coalesce("_a._sb", "_kb").alias("_r"))
    else:
        out.append(F.coalesce("_a._sf", "_kf").alias("_r"))
    return j.select(*out)


def nearest_minute_join(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, left_ts: str,
                        right_ts: str, right_cols: list[str], tie_cols: list[str] | None = None) -> DataFrame:
    """For each left row, the right row nearest in time, before or after.

    Distance is the absolute difference in whole minutes after truncating both
    times to the minute; ties go to the earlier right time, then to smaller
    ``tie_cols``.  Returns (left_id, _r, minutes_apart).
    """
    tie_cols = tie_cols or []
    rm = right.withColumn("_m", F.floor(F.unix_seconds(F.col(right_ts)) / 60).cast("long"))
    lm = left.withColumn("_lm", F.floor(F.unix_seconds(F.col(left_ts)) / 60).cast("long"))
    # The earliest row of a minute is the only one that can win in its minute.
    both = asof_join(lm, rm, keys, left_id, F.col("_lm"), F.col("_m"), right_cols + ["_m"], direction="both",
                     right_order=[F.unix_micros(F.col(right_ts)), *[F.col(c) for c in tie_cols]], bucket=1440, first_only=True)
    j = lm.select(left_id, "_lm").join(both, on=left_id, how="left")
    db = F.col("_lm") - F.col("_rb._m")
    df_ = F.col("_rf._m") - F.col("_lm")
    use_back = F.col("_rb").isNotNull() & (F.col("_rf").isNull() | (db <= df_))
    pick = F.when(use_back, F.col("_rb")).otherwise(F.col("_rf"))
    dist = F.when(use_back, db).otherwise(df_)
    return j.select(left_id, pick.alias("_r"), dist.cast("int").alias("minutes_apart"))
