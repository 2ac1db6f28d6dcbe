"""Trip tracking over observation ticks: event-key changes, debounced confirmations and
the trip-phase state machine, in batch and streaming forms.

A tick's key is empty without an event, else (event_id, dest_lat and dest_lng
rounded to 4 decimals).  Exact repeated ticks count once and each user's ticks
are taken in observed_at order.

Batch forms are windows over each user's ticks.  So that one very active user
cannot pull all of their history into one task, windows are partitioned by
user *and* day, and the few values that cross a day boundary (the previous
tick, tick counts, the start of the current run) are carried over from a
per-(user, day) summary.  The trip-phase machine is sequential per user; its
transition function is shared by the batch form (``applyInPandas``) and the
stream form (``applyInPandasWithState``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_US = 86_400_000_000
CONFIRM_CHECKS = 5
LEAVE_WINDOW_S = 600
TIMED_REFRESH_S = 60
COOLDOWN_S = 600
ARRIVAL_CHECKS = 5


def tick_keys(obs: DataFrame) -> DataFrame:
    """Distinct ticks with their event key columns (k_event, k_lat, k_lng; all null when empty)."""
    d = obs.dropDuplicates(["user_id", "observed_at"])
    has = F.col("event_id").isNotNull()
    return d.select(
        "user_id", "observed_at", "event_id", "leave_by", "start_time", "estimated_arrival",
        F.when(has, F.col("event_id")).alias("k_event"),
        F.when(has, F.round("dest_lat", 4)).alias("k_lat"),
        F.when(has, F.round("dest_lng", 4)).alias("k_lng"),
    )


def _key_struct(prefix: str = "k_") -> F.Column:
    return F.struct(F.col(f"{prefix}event").alias("e"), F.col(f"{prefix}lat").alias("a"), F.col(f"{prefix}lng").alias("o"))


def tick_sequence(obs: DataFrame) -> DataFrame:
    """Ticks with the previous tick's key, the tick's ordinal and its run's first ordinal.

    A run is a maximal sequence of ticks with the same non-empty key.
    """
    k = tick_keys(obs).withColumn("_b", F.floor(F.unix_micros("observed_at") / DAY_US))
    k = k.withColumn("_key", F.when(F.col("k_event").isNotNull(), _key_struct()))
    w = Window.partitionBy("user_id", "_b").orderBy("observed_at")
    k = k.withColumn("_rn", F.row_number().over(w)).withColumn("_prev_local", F.lag("_key").over(w))
    k = k.withColumn("_first_local", F.row_number().over(w) == 1)
    # Per-(user, day) summary: tick count and last key; carried into later days.
    summ = k.groupBy("user_id", "_b").agg(F.count("*").alias("_n"), F.max_by("_key", "observed_at").alias("_last"))
    ws = Window.partitionBy("user_id").orderBy("_b")
    summ = (summ.withColumn("_offset", F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_carry_key", F.lag("_last").over(ws))
            .withColumn("_has_prev_day", F.lag("_b").over(ws).isNotNull()))
    k = k.join(summ.select("user_id", "_b", "_offset", "_carry_key", "_has_prev_day"), on=["user_id", "_b"], how="inner")
    k = k.withColumn("_ord", F.col("_offset") + F.col("_rn"))
    prev = F.when(F.col("_first_local"), F.col("_carry_key")).otherwise(F.col("_prev_local"))
    k = k.withColumn("_prev", prev)
    starts = F.col("_key").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_key"))
    k = k.withColumn("_start", starts)
    k = k.withColumn("_local_run", F.max(F.when(F.col("_start"), F.col("_ord"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The run start carried in from earlier days: the last start ordinal of any earlier day.
    day_start = k.groupBy("user_id", "_b").agg(F.max(F.when(F.col("_start"), F.col("_ord"))).alias("_day_start"))
    day_start = day_start.withColumn("_carry_run", F.max("_day_start").over(
        ws.rowsBetween(Window.unboundedPreceding, -1)))
    k = k.join(day_start.select("user_id", "_b", "_carry_run"), on=["user_id", "_b"], how="inner")
    run_start = F.when(F.col("_key").isNotNull(), F.coalesce("_local_run", "_carry_run"))
    return k.select("user_id", "observed_at", "event_id", "leave_by", "start_time", "estimated_arrival",
                    "k_event", "k_lat", "k_lng", F.col("_prev.e").alias("p_event"), F.col("_prev.a").alias("p_lat"),
                    F.col("_prev.o").alias("p_lng"), F.col("_ord").alias("ord"), run_start.alias("run_start"))


def event_changes(obs: DataFrame) -> DataFrame:
    """A row whenever a user's key appears, changes or disappears."""
    s = tick_sequence(obs)
    cur_e, prev_e = F.col("k_event").isNotNull(), F.col("p_event").isNotNull()
    same = (F.col("k_event").eqNullSafe(F.col("p_event")) & F.col("k_lat").eqNullSafe(F.col("p_lat"))
            & F.col("k_lng").eqNullSafe(F.col("p_lng")))
    change = (F.when(cur_e & ~prev_e, F.lit("appeared"))
              .when(~cur_e & prev_e, F.lit("disappeared"))
              .when(cur_e & prev_e & ~same, F.lit("changed")))
    return s.select("user_id", "observed_at", change.alias("change"), F.col("k_event").alias("event_id"),
                    F.col("k_lat").alias("dest_lat"), F.col("k_lng").alias("dest_lng"),
                    F.col("p_event").alias("prev_event_id")).filter(F.col("change").isNotNull())


def stable_events(obs: DataFrame, checks: int = CONFIRM_CHECKS) -> DataFrame:
    """A confirmation at the (checks + 1)-th consecutive tick of a run with one non-empty key."""
    s = tick_sequence(obs)
    hit = F.col("k_event").isNotNull() & ((F.col("ord") - F.col("run_start")) == checks)
    return s.filter(hit).select("user_id", F.col("observed_at").alias("confirmed_at"), F.col("k_event").alias("event_id"),
                                F.col("k_lat").alias("dest_lat"), F.col("k_lng").alias("dest_lng"))


# ---------------------------------------------------------------- trip phases


@dataclass
class TripState:
    phase: str = "NO_EVENT"
    candidate: str | None = None
    count: int = 0
    confirmed: str | None = None
    entered_at: float | None = None
    last_timed: float | None = None
    checks: int = 0


def step(state: TripState, t: float, key: str | None, leave_by: float | None, start: float | None,
         arrival: float | None) -> tuple[TripState, bool]:
    """Apply one tick to a user's state: rules left to right, at most one phase change.

    Returns the new state and whether recommendations must be refreshed.
    """
    s, refresh = TripState(**asdict(state)), False

    def enter(phase):
        s.phase, s.entered_at = phase, t
        if phase == "EVENT_DETECTED_BURST":
            s.candidate, s.count = key, 0
        if phase == "LEAVE_WINDOW":
            s.last_timed = None
        if phase == "ARRIVAL_VERIFY":
            s.checks = 0

    p = s.phase
    if p == "NO_EVENT":
        if key is not None:
            enter("EVENT_DETECTED_BURST")
    elif p == "EVENT_DETECTED_BURST":
        if key is None:
            enter("NO_EVENT")
        elif key == s.candidate:
            s.count += 1
            if s.count >= CONFIRM_CHECKS:
                s.confirmed, refresh = key, True
                enter("WATCHING")
        else:
            s.candidate, s.count, refresh = key, 0, True
    elif p in ("WATCHING", "LEAVE_WINDOW", "IN_TRANSIT"):
        if key is None:
            enter("NO_EVENT")
            return s, refresh
        if key != s.confirmed:
            s.confirmed, refresh = key, True
        if p == "WATCHING":
            if start is not None and start < t:
                enter("NO_EVENT")
            elif leave_by is not None and leave_by - t <= LEAVE_WINDOW_S:
                enter("LEAVE_WINDOW")
        elif p == "LEAVE_WINDOW":
            if (t - (s.entered_at or t) >= TIMED_REFRESH_S
                    and (s.last_timed is None or t - s.last_timed >= TIMED_REFRESH_S)):
                refresh, s.last_timed = True, t
            if leave_by is not None and t >= leave_by:
                enter("IN_TRANSIT")
        else:
            due = arrival if arrival is not None else start
            if due is not None and t >= due:
                enter("ARRIVAL_VERIFY")
            else:
                refresh = True
    elif p == "ARRIVAL_VERIFY":
        s.checks += 1
        if key is not None and key != s.confirmed:
            enter("EVENT_DETECTED_BURST")
        elif s.checks >= ARRIVAL_CHECKS:
            enter("POST_ARRIVAL_COOLDOWN")
    elif p == "POST_ARRIVAL_COOLDOWN":
        if key is not None:
            enter("EVENT_DETECTED_BURST")
        elif t - (s.entered_at or t) >= COOLDOWN_S:
            enter("NO_EVENT")
    return s, refresh


PHASE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("event_id", T.StringType()), T.StructField("phase", T.StringType()),
    T.StructField("needs_refresh", T.BooleanType()),
])

STATE_FIELDS = [("phase", T.StringType()), ("candidate", T.StringType()), ("count", T.IntegerType()),
                ("confirmed", T.StringType()), ("entered_at", T.DoubleType()), ("last_timed", T.DoubleType()),
                ("checks", T.IntegerType()), ("last_t", T.DoubleType())]
STATE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATE_FIELDS])


def _epoch_seconds(col: pd.Series) -> np.ndarray:
    """Seconds since the epoch as floats, NaN for missing values (vectorised)."""
    v = col.to_numpy()
    if v.dtype.kind != "M":
        v = pd.to_datetime(col, utc=True).dt.tz_localize(None).to_numpy()
    out = v.astype("datetime64[us]").astype("int64") / 1e6
    out[np.isnat(v)] = np.nan
    return out


def _keys(pdf: pd.DataFrame) -> list:
    def fmt(x):
        return "None" if x is None or x != x else f"{x:.4f}"

    return [None if e is None or e != e else f"{e}|{fmt(a)}|{fmt(o)}"
            for e, a, o in zip(pdf["event_id"].tolist(), pdf["dest_lat"].tolist(), pdf["dest_lng"].tolist())]


def run_ticks(user_id, pdf: pd.DataFrame, state: TripState, last_t: float | None = None):
    """Apply a user's ticks in time order; ticks not newer than ``last_t`` are dropped as late.

    Columns are converted once per group; only the state transition itself
    runs per tick.
    """
    pdf = pdf.sort_values("observed_at", kind="stable").reset_index(drop=True)
    t_arr = _epoch_seconds(pdf["observed_at"])
    lb, st, ea = (_epoch_seconds(pdf[c]) for c in ("leave_by", "start_time", "estimated_arrival"))
    keys = _keys(pdf)
    obs_at, events = pdf["observed_at"].tolist(), pdf["event_id"].tolist()
    nan = lambda v: None if v != v else float(v)
    rows = []
    for i in range(len(pdf)):
        t = float(t_arr[i])
        if last_t is not None and t <= last_t:
            continue
        state, refresh = step(state, t, keys[i], nan(lb[i]), nan(st[i]), nan(ea[i]))
        ev = events[i]
        rows.append((user_id, obs_at[i], None if ev is None or ev != ev else ev, state.phase, refresh))
        last_t = t
    return rows, state, last_t


def trip_phases(obs: DataFrame) -> DataFrame:
    """Every tick labelled with the user's trip phase and whether to refresh recommendations.

    A user's ticks form one group; they are bounded by the tick rate over the
    observed period, not by the number of users.
    """
    ticks = obs.dropDuplicates(["user_id", "observed_at"]).select(
        "user_id", "observed_at", "event_id", "dest_lat", "dest_lng", "leave_by", "start_time", "estimated_arrival")

    def per_user(pdf: pd.DataFrame) -> pd.DataFrame:
        uid = int(pdf["user_id"].iloc[0])
        rows, _, _ = run_ticks(uid, pdf, TripState())
        return pd.DataFrame(rows, columns=[f.name for f in PHASE_SCHEMA.fields])

    return ticks.groupBy("user_id").applyInPandas(per_user, PHASE_SCHEMA)


def land_by_period(obs: DataFrame, landing: str, days: int = 7) -> Iterator[int]:
    """Write ticks into ``landing`` period by period (``days`` UTC days each), yielding after each.

    A stream that runs to its end after each period replays the history in order.
    The ticks of a period are spread over tasks by user.
    """
    period = F.floor(F.unix_seconds("observed_at") / (86400 * days))
    for (p,) in obs.select(period.alias("p")).distinct().orderBy("p").collect():
        obs.filter(period == p).repartition("user_id").write.mode("append").parquet(landing)
        yield p


def trip_phases_stream(tick_stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Streaming trip phases: per-user state carried across micro-batches.

    Ticks of a micro-batch are applied in observed_at order; a tick not newer
    than the user's last applied tick arrives too late and is dropped.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    def fn(key, pdfs, state):
        uid = int(key[0])
        if state.exists:
            st = state.get
            s = TripState(st[0], st[1], int(st[2]), st[3], st[4], st[5], int(st[6]))
            last_t = st[7]
        else:
            s, last_t = TripState(), None
        # A user's ticks may arrive in several chunks, each in its own order; they are sorted together.
        out, s, last_t = run_ticks(uid, pd.concat(list(pdfs), ignore_index=True), s, last_t)
        state.update((s.phase, s.candidate, s.count, s.confirmed, s.entered_at, s.last_timed, s.checks, last_t))
        yield pd.DataFrame(out, columns=[f.name for f in PHASE_SCHEMA.fields])

    ticks = tick_stream.withWatermark("observed_at", watermark).dropDuplicatesWithinWatermark(["user_id", "observed_at"])
    return ticks.groupBy("user_id").applyInPandasWithState(fn, PHASE_SCHEMA, STATE_SCHEMA, "append",
                                                           GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------- changes and confirmations as streams


CHANGE_SCHEMA = ("user_id long, observed_at timestamp, change string, event_id string, dest_lat double, dest_lng double, "
                 "prev_event_id string")
STABLE_SCHEMA = "user_id long, confirmed_at timestamp, event_id string, dest_lat double, dest_lng double"
#: A user's last key, how many ticks have had it in a row, and the ticks that wait for the watermark.
FOLLOW_STATE = ("event string, lat double, lng double, run long, "
                "at array<long>, events array<string>, lats array<double>, lngs array<double>")


def _change(user_id: int, at: int, key: tuple, last: tuple, run: int) -> tuple | None:
    """The row for a tick whose key differs from the one before."""
    if key == last:
        return None
    change = "changed" if key[0] and last[0] else "appeared" if key[0] else "disappeared"
    return user_id, at, change, *key, last[0]


def _confirmation(checks: int):
    """Rows for the ticks that confirm a key, ``checks`` ticks after its first."""
    return lambda user_id, at, key, last, run: (user_id, at, *key) if key[0] and run == checks + 1 else None


def _followed(ticks: DataFrame, delay: str, schema: str, report) -> DataFrame:
    """Rows that ``report`` makes of each user's ticks in the order of their times.

    Ticks may arrive in any order within ``delay``: they wait in the user's state until
    the watermark has passed them. Repeated ticks count once. ``report`` gets the tick's key,
    the key before it and how many ticks in a row have had the key.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    names = [part.split()[0] for part in schema.split(", ")]
    missing = lambda values: [None if v is None or v != v else v for v in values]

    def fn(user, pdfs, state):
        *last, run, at, events, lats, lngs = state.get if state.exists else (None, None, None, 0, [], [], [], [])
        last, waiting = tuple(last), dict(zip(at, zip(events, lats, lngs)))
        for pdf in pdfs:
            for tick, *key in zip(pdf["at"].tolist(), *(missing(pdf[c].tolist()) for c in ("event_id", "lat", "lng"))):
                waiting.setdefault(tick, tuple(key))
        passed, rows = state.getCurrentWatermarkMs() * 1000, []
        for tick in sorted(t for t in waiting if t <= passed):
            key = waiting.pop(tick)
            key = key if key[0] is not None else (None, None, None)
            run = run + 1 if key == last else 1
            row, last = report(user[0], tick, key, last, run), key
            if row:
                rows.append(row)
        left = sorted(waiting)
        state.update((*last, run, left, *([waiting[t][i] for t in left] for i in range(3))))
        if left:
            state.setTimeoutTimestamp(max(left[0] // 1000, passed // 1000) + 1)
        if rows:
            made = pd.DataFrame(rows, columns=names)
            made[names[1]] = pd.to_datetime(made[names[1]], unit="us", utc=True)
            yield made

    keyed = ticks.withWatermark("observed_at", delay).select(
        "user_id", "observed_at", F.unix_micros("observed_at").alias("at"), "event_id",
        F.round("dest_lat", 4).alias("lat"), F.round("dest_lng", 4).alias("lng"))
    return keyed.groupBy("user_id").applyInPandasWithState(fn, schema, FOLLOW_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def event_changes_stream(ticks: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming form of :func:`event_changes`."""
    return _followed(ticks, delay, CHANGE_SCHEMA, _change)


def stable_events_stream(ticks: DataFrame, checks: int = CONFIRM_CHECKS, delay: str = "10 minutes") -> DataFrame:
    """Streaming form of :func:`stable_events`."""
    return _followed(ticks, delay, STABLE_SCHEMA, _confirmation(checks))


def _start(made: DataFrame, folder: str):
    """A query that writes ``made`` and runs no batches without new files, as the next period's batch does their work."""
    spark, setting = made.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return made.writeStream.format("parquet").option("path", f"{folder}/rows").option(
            "checkpointLocation", f"{folder}/checkpoint").start()
    finally:
        spark.conf.set(setting, before)


def replay(obs: DataFrame, folder: str, follow, days: int = 7, close: bool = True) -> DataFrame:
    """The rows that a stream makes of a history of ticks, landed period by period.

    ``follow`` turns the stream of ticks into the stream that is written. One query runs
    throughout. With ``close``, two last ticks without a user follow: the first lets the
    watermark pass all others, and the second brings the batch that takes them.
    """
    spark, landing, rows = obs.sparkSession, f"{folder}/landing", f"{folder}/rows"
    for path in (landing, rows):
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    made = follow(spark.readStream.schema(obs.schema).parquet(landing))
    query = _start(made, folder)
    try:
        for _ in land_by_period(obs, landing, days):
            query.processAllAvailable()
        nobody = [F.lit(None).cast(f.dataType).alias(f.name) for f in obs.schema if f.name != "observed_at"]
        last = obs.agg(F.max("observed_at").alias("observed_at")).filter("observed_at is not null")
        for later in (1, 2) if close else ():
            end = F.col("observed_at") + F.expr(f"interval {later * (days + 1)} days")
            last.select(end.alias("observed_at"), *nobody).write.mode("append").parquet(landing)
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(made.schema).parquet(rows)
