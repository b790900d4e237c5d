"""Scores of a stream of readings against one batch scoring of all of them."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from homesignal.plans import events
from homesignal.streaming.scoring import start_reading_scores


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, events.noise_model(spark, root), *events.frozen_scaler(spark, root)


def land(root, folder, name, condition, order="ts"):
    """Write some of the readings' latest deliveries as one landing file."""
    os.makedirs(f"{folder}/gas_readings.parquet", exist_ok=True)
    duckdb.sql(
        f"""COPY (SELECT * FROM read_parquet('{root}/gas_readings.parquet') WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1 ORDER BY {order})
        TO '{folder}/gas_readings.parquet/{name}.parquet' (FORMAT parquet)"""
    )


def scores(df):
    return {r.reading_id: (r.t2, r.event) for r in df.collect()}


def test_replay_in_order_over_restarts_equals_batch(spark, fitted, tmp_path):
    root, *model = fitted
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    days = ["2000-01-01 00:00", "2026-01-08 00:00", "2026-01-08 07:00", "2026-01-14 00:00", "2026-01-15 00:00", "2026-03-01 00:00"]
    for i, (begin, end) in enumerate(zip(days, days[1:])):
        land(root, landing, i, f"ts >= '{begin}:00+00' AND ts < '{end}:00+00'")
        if i != 1:
            start_reading_scores(spark, landing, out, checkpoint, *model, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert got.where("late").isEmpty() and got.count() == got.select("reading_id").distinct().count()
    batch = events.detect_events_frozen_scaler(spark, root)
    want, got = scores(batch), scores(got)
    assert got.keys() <= want.keys()
    # Only readings whose followers haven't come yet may be missing.
    missing = batch.where(~F.col("reading_id").isin(list(got))).groupBy("unit_id").count().collect()
    assert max(r["count"] for r in missing) <= 5
    assert any(t2 is not None for t2, _ in got.values())
    for key, (t2, event) in got.items():
        if t2 is None or want[key][0] is None:
            assert (t2, event) == want[key]
        else:
            assert t2 == pytest.approx(want[key][0], rel=1e-6)
            assert event == want[key][1] or abs(t2 - 1) < 1e-6


def test_late_and_repeated_readings_are_passed_on(spark, fitted, tmp_path):
    root, *model = fitted
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    (unit,), = duckdb.sql(f"SELECT min(unit_id) FROM read_parquet('{root}/gas_readings.parquet')").fetchall()
    land(root, landing, "a", f"unit_id = {unit} AND ts >= '2026-01-07 00:00:00+00' AND ts < '2026-01-08 00:00:00+00'")
    start_reading_scores(spark, landing, out, checkpoint, *model)
    before = scores(spark.read.parquet(out))
    land(root, landing, "b", f"unit_id = {unit} AND ts >= '2026-01-06 22:00:00+00' AND ts < '2026-01-07 02:00:00+00'")
    start_reading_scores(spark, landing, out, checkpoint, *model)
    late = spark.read.parquet(out).where("late")
    assert late.count() == spark.read.parquet(f"{landing}/gas_readings.parquet/b.parquet").count()
    assert late.where("t2 is not null or event = 1").isEmpty()
    assert scores(spark.read.parquet(out).where("not late")) == before


def test_a_long_backlog_of_one_home_is_scored_in_chunks(spark):
    import numpy as np

    from homesignal.plans.events import CH
    from homesignal.streaming.scoring import score_ready

    # Made-up readings of a single home, one a minute.
    at = F.timestamp_seconds(F.lit(1768000000) + F.col("id") * 60).alias("ts")
    channels = [F.randn(i).alias(c) for i, c in enumerate(CH)]
    series = spark.range(10000).select(F.lit(1).cast("long").alias("unit_id"), F.col("id").alias("reading_id"), at, *channels, F.lit(False).alias("scored"))
    scored = score_ready(series, series.limit(0), np.eye(len(CH)), np.zeros(len(CH)))
    assert scored.count() == 10000 - 5
    in_python = [line for line in scored._jdf.queryExecution().toString().splitlines() if "FlatMapGroupsIn" in line]
    assert in_python and all("chunk" in line for line in in_python)
