"""Physical-plan properties of the heavy jobs."""

import contextlib
import io
import os

import pytest

from homesignal.plans import events, gas_quality, ingest
from homesignal.plans.settings import CAMPAIGN
from homesignal.sources import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scoring_plan_is_chunked_and_vectorized(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(events.rolling_t2_scores(spark, root))
    assert "BatchEvalPython" not in text
    assert "FlatMapGroupsInPandas" in text
    assert "hashpartitioning(unit_id" in text and "chunk" in text


def test_smoothing_windows_never_partition_by_unit_alone(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(events.rolling_median_readings(spark, root))
    for line in text.splitlines():
        if "Window [percentile" in line or "Window [row_number" in line:
            assert "windowspecdefinition(unit_id" in line
            assert ("chunk" in line) or ("_seq_day" in line)


def test_scan_prunes_free_text_and_pushes_time_filter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(gas_quality.channel_daily_stats(spark, root))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "board_status" not in scan
    monitored = plan(events.readings(spark, root).where("ts < timestamp'2026-02-08 00:00:00'"))
    assert "board_status" not in [line for line in monitored.splitlines() if "FileScan parquet" in line][0]


@pytest.fixture(scope="module")
def clean_folder(spark, data_dir, tmp_path_factory):
    """A table folder beside whose deliveries lies the clean table by day."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("gas_readings", "presence_readings"):
        os.symlink(os.path.join(data_dir, "odd", f"{name}.parquet"), f"{folder}/{name}.parquet")
    ingest.ingest_gas_readings(spark, folder, f"{folder}/clean_gas_readings.parquet")
    return folder


def test_event_jobs_read_only_the_days_of_their_periods(spark, clean_folder):
    for df, bounds in (
        (events.baseline_daily_median(spark, clean_folder), ["(day#", ">= 2026-02-09)", "<= 2026-02-17)"]),
        (events.readings(spark, clean_folder, end=CAMPAIGN.monitored_end), ["<= 2026-02-08)"]),
    ):
        text = plan(df)
        filters = text.split("PartitionFilters: ")[1].split("PushedFilters")[0]
        assert all(bound in filters for bound in bounds), filters
        assert text.count("FileScan") == text.count("clean_gas_readings") and "board_status" not in text


def test_clean_table_gives_the_results_of_all_deliveries(spark, data_dir, clean_folder):
    for job in (events.train_noise_model, events.detect_events, events.recognize_activity, events.event_report):
        found, want = (sorted(map(tuple, job(spark, root).collect())) for root in (clean_folder, os.path.join(data_dir, "odd")))
        assert len(found) == len(want)
        for a, b in zip(found, want):
            assert all(x == y or x == pytest.approx(y, rel=1e-6, abs=1e-9) for x, y in zip(a, b))


@pytest.mark.parametrize("job", [events.detect_events, events.detect_events_frozen_scaler, events.label_series])
def test_event_jobs_go_through_the_deliveries_once(spark, data_dir, monkeypatch, job):
    read, calls = tables.gas_readings, []
    monkeypatch.setattr(tables, "gas_readings", lambda *args: calls.append(args) or read(*args))
    assert job(spark, os.path.join(data_dir, "sf0.001")).count() > 0
    assert len(calls) == 1


def test_hour_profile_scores_readings_once(spark, data_dir):
    text = plan(events.event_hour_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert "FlatMapGroupsInPandas" not in text


def test_readings_delivered_once_are_not_copied(spark, tmp_path):
    # Made-up deliveries: reading 2 comes twice, and the later one moves it in time.
    times = [("2026-01-12 00:00:00", "10"), ("2026-01-12 00:01:00", "10"), ("2026-01-13 00:01:00", "11"), ("2026-01-12 00:02:00", "10")]
    rows = [(i, 1, ts, float(n), f"2026-01-14 {hour}:00:00") for n, (i, (ts, hour)) in enumerate(zip((1, 2, 2, 3), times))]
    gas = spark.createDataFrame(rows, "reading_id long, unit_id long, ts string, v double, received_at string")
    gas = gas.select("reading_id", "unit_id", *[gas[c].cast("timestamp").alias(c) for c in ("ts", "received_at")], *[gas.v.alias(c) for c in events.CH])
    gas.write.parquet(f"{tmp_path}/gas_readings.parquet")

    shared = events.readings(spark, events.shared_readings(spark, str(tmp_path)))
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, events.readings(spark, str(tmp_path)).collect()))
    copied = [f for f in shared.inputFiles() if "gas_readings.parquet" not in f or "clean_gas_readings" in f]
    assert {r.reading_id for r in spark.read.parquet(*copied).collect()} == {2}
