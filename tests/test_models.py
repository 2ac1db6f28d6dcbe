"""Forests beat constant predictors on held-out rows and survive save and load;
cold-start crowd draws follow their priors."""

import re
import tempfile
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from wayfarer.functions.timefns import ts_lit
from wayfarer.ml import features as mlf
from wayfarer.ml import models
from wayfarer.operators import outcomes
from wayfarer.plans import jobs
from wayfarer.tables import SCHEMAS, Tables


def _split(df, key):
    h = F.abs(F.xxhash64(F.col(key))) % 10
    return df.filter(h < 8), df.filter(h >= 8)


def test_duration_forest_beats_the_mean_and_round_trips(spark, sf001):
    t = Tables(spark, sf001)
    rows = jobs._blend(t, ts_lit(None)).cache()
    train, held = _split(rows, "row_id")
    model = models.fit_duration_model(train, trees=100, depth=10)
    mean = train.agg(F.avg("label")).collect()[0][0]
    pred = model.transform(models.vectors(held))
    mae = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).collect()[0][0]
    base = held.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).collect()[0][0]
    assert mae < base
    d = tempfile.mkdtemp(prefix="wayfarer-model-test-")
    models.save(model, f"{d}/m")
    again = models.load(f"{d}/m").transform(models.vectors(held)).select("row_id", "prediction")
    a = {r[0]: r[1] for r in pred.select("row_id", "prediction").collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a == b
    imp = models.feature_importances(spark, model).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6 and all(r["importance"] >= 0 for r in imp)
    assert sorted(r["rank"] for r in imp) == list(range(1, 12))


def test_crowd_forest_beats_majority_share(spark, sf001):
    t = Tables(spark, sf001)
    rows = jobs._crowd_rows(t, ts_lit(None)).cache()
    train, held = _split(rows, "prediction_id")
    model = models.fit_crowd_model(train, trees=100, depth=10)
    acc = (model.transform(models.vectors(held))
           .agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0])
    counts = held.groupBy("label").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    assert acc >= majority


def test_cold_start_crowd_shares_follow_priors(spark):
    # Made-up feature rows: one calm group and one rush-hour-and-rain group of 3,000 rows each.
    calm = spark.range(3000).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("option_id"),
                                    F.lit(0).alias("rush_hour"), F.lit(0).alias("is_rainy"), F.lit(0).alias("bus_headway_gap"))
    wet = spark.range(3000).select(F.concat(F.lit("w"), F.col("id").cast("string")).alias("option_id"),
                                   F.lit(1).alias("rush_hour"), F.lit(1).alias("is_rainy"), F.lit(0).alias("bus_headway_gap"))
    draws = mlf.cold_start_crowds(calm.unionByName(wet))
    shares = {(r["g"], r["label"]): r["n"] / 3000 for r in
              draws.groupBy(F.substring("option_id", 1, 1).alias("g"), "label").agg(F.count("*").alias("n")).collect()}
    for g, (p0, p1, p2) in [("c", (0.80, 0.15, 0.05)), ("w", (0.10, 0.40, 0.50))]:
        for label, p in enumerate((p0, p1, p2)):
            assert abs(shares.get((g, label), 0) - p) <= 0.03, (g, label)
    again = mlf.cold_start_crowds(calm.unionByName(wet))
    assert sorted(map(tuple, draws.collect())) == sorted(map(tuple, again.collect()))


def test_blend_is_stable_and_counts_add_up(spark, sf001):
    t = Tables(spark, sf001)
    a = jobs._blend(t, ts_lit(None), 500)
    b = jobs._blend(t, ts_lit(None), 500)
    obs = a.filter(F.col("source") == "observed").count()
    cold = a.filter(F.col("source") == "cold_start").count()
    assert cold == 500 and obs > 0
    assert sorted(r["row_id"] for r in a.collect()) == sorted(r["row_id"] for r in b.collect())


def test_training_rows_are_shared_out_over_the_cores(spark):
    # Made-up rows that lie in a single partition, as they do when read from one file.
    n = 2 * models.ROWS_PER_TASK
    rows = spark.range(n, numPartitions=1).select(
        F.col("id").cast("string").alias("row_id"), F.array((F.col("id") % 7).cast("double")).alias("features"),
        (F.col("id") % 50).cast("double").alias("label"))
    sizes = [r["count"] for r in models.shared_out(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 2 and sum(sizes) == n and max(sizes) < 0.6 * n
    assert models.shared_out(rows.limit(100)).rdd.getNumPartitions() == 1


def test_rows_keep_their_tree_nodes_between_levels_and_grow_the_same_trees(spark):
    # Made-up rows whose label follows their features.
    rows = spark.range(600).select(F.array((F.col("id") % 7).cast("double"), (F.col("id") % 11).cast("double")).alias("features"),
                                   (F.col("id") % 7 % 3).cast("double").alias("label"))
    for fit, plain in ((models.fit_duration_model, RandomForestRegressor(featureSubsetStrategy="all")),
                       (models.fit_crowd_model, RandomForestClassifier(featureSubsetStrategy="sqrt"))):
        forest = fit(rows, trees=5, depth=4).stages[-1]
        assert forest.getOrDefault("cacheNodeIds")
        plain.setParams(featuresCol="fv", labelCol="label", numTrees=5, maxDepth=4, seed=42)
        trees = lambda model: [tree.toDebugString.split("\n", 1)[1] for tree in model.trees]
        assert trees(forest) == trees(plain.fit(models.vectors(rows)))


def _trips(spark):
    """Made-up trips of two past appointments: labelled, without outcome, and without a boarding stop."""
    at = lambda text: datetime.fromisoformat(f"2025-03-{text}+00:00")
    table = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows], SCHEMAS[name])
    events = table("calendar_events", [{"event_id": e, "start_time": at(s)} for e, s in (("a", "10T08:00"), ("b", "11T09:00"))])
    options = table("route_options", [{"option_id": f"{e}1", "event_id": e, "total_duration_min": 30} for e in "ab"])
    legs = table("route_legs", [{"leg_id": f"{e}11", "option_id": f"{e}1", "leg_sequence": 1, "mode": "BUS", "service_no": "7",
                                 "duration_min": 30} for e in "ab"])
    predictions = table("predictions", [
        {"prediction_id": "p1", "event_id": "a", "option_id": "a1", "actual_min": 33, "actual_crowd": "SDA",
         "boarding_stop_code": "s", "transit_service_no": "7"},
        {"prediction_id": "p2", "event_id": "b", "option_id": "b1", "boarding_stop_code": "s", "transit_service_no": "7"},
        {"prediction_id": "p3", "event_id": "b", "option_id": "b1", "actual_min": 31, "transit_service_no": "7"}])
    arrivals = table("bus_arrivals", [
        {"bus_stop_code": stop, "service_no": "7", "next_bus_mins": mins, "load": load, "fetched_at": at(when)}
        for stop, mins, load, when in (("s", 4, "SEA", "10T07:50"), ("s", 9, "LSD", "11T08:58"), ("t", 2, "SDA", "11T08:59"))])
    return events, options, legs, predictions, arrivals


def test_training_rows_look_through_the_arrivals_once(spark, capsys):
    events, options, _, predictions, arrivals = _trips(spark)
    weather = spark.createDataFrame([], SCHEMAS["weather_forecast"])
    snapshots = mlf.labelled_snapshots(predictions, events, arrivals)
    for training_set, label in ((mlf.duration_training_set, 33.0), (mlf.crowd_training_set, 1.0)):
        rows = training_set(predictions, events, options, arrivals, weather)
        rows.explain()
        assert len(re.findall(r"Scan.*\bload#", capsys.readouterr().out)) == 1
        labels = {r["prediction_id"]: (r["features"], r["label"]) for r in rows.collect()}
        assert labels["p1"][1] == label and 4.0 in labels["p1"][0]
        shared = training_set(predictions, events, options, arrivals, weather, snapshots)
        assert {r["prediction_id"]: (r["features"], r["label"]) for r in shared.collect()} == labels


def test_backfills_share_one_look_through_the_arrivals(spark):
    events, options, legs, predictions, arrivals = _trips(spark)
    alerts, polls = (spark.createDataFrame([], SCHEMAS[name]) for name in ("train_alerts", "alighting_polls"))
    now = ts_lit("2025-03-12")
    seen = outcomes.sightings(outcomes.without_outcome(predictions, events, now), arrivals, now)
    for given, history in ((None, arrivals), (seen, arrivals.limit(0))):
        minutes = outcomes.backfill_durations(predictions, events, options, legs, history, alerts, polls, now, seen=given)
        assert {r["prediction_id"]: r["actual_min"] for r in minutes.collect()} == {"p1": 33, "p2": 39, "p3": 31}
        crowds = outcomes.backfill_crowds(predictions, events, history, now, given)
        assert {r["prediction_id"]: r["actual_crowd"] for r in crowds.collect()} == {"p1": "SDA", "p2": "LSD", "p3": "SDA"}
