"""Refreshed maps equal one full scoring whatever arrives, and when."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from homesignal.functions.calendar import utc_date
from homesignal.operators.activity import activity_map
from homesignal.operators.components import NoiseModel
from homesignal.operators.profiles import binned_pair_histograms
from homesignal.plans import ingest
from homesignal.plans.events import CH, frozen_scores
from homesignal.sources.schemas import TABLES

START = dt.datetime(2026, 1, 13, tzinfo=dt.timezone.utc)


def reading(unit, number, at, received, shift=0.0):
    values = [10 + math.sin(number * (i + 1)) * (i + 1) + shift for i in range(9)]
    return (unit * 10_000 + number, unit, at, *values, received, "ok")


def made_up_readings():
    """Two homes with a reading every 20 minutes and a silence of five days."""
    rows = []
    for unit in (1, 2):
        for n in range(900):
            at = START + dt.timedelta(minutes=20 * n) + (dt.timedelta(days=5) if n >= 600 else dt.timedelta())
            rows.append(reading(unit, n, at, at + dt.timedelta(minutes=1)))
    return rows


@pytest.fixture(scope="module")
def scoring(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    values = rng.normal(size=(60, 9))
    model = NoiseModel.from_correlation(CH, np.corrcoef(values.T))
    return model, {c: 10.0 for c in CH}, {c: 1.0 + i for i, c in enumerate(CH)}


def full_maps(readings, scoring):
    model, mean, std = scoring
    from homesignal.operators.deliveries import clean_readings

    scored = frozen_scores(clean_readings(readings), mean, std, model)
    return activity_map(scored.where(utc_date("ts") <= F.lit("2026-02-07").cast("date")), by=["unit_id"])


def test_reingest_leaves_no_moved_reading_behind(spark, tmp_path):
    rows = made_up_readings()[:3]
    for part in ("a", "b"):
        spark.createDataFrame(rows, TABLES["gas_readings"]).write.parquet(f"{tmp_path}/{part}/gas_readings.parquet")
        table = ingest.ingest_gas_readings(spark, f"{tmp_path}/{part}", output_path=f"{tmp_path}/clean")
        assert sorted(r.reading_id for r in table.collect()) == [10_000, 10_001, 10_002]
        rows = [*rows, *[reading(1, n, START + dt.timedelta(days=3), START + dt.timedelta(days=9)) for n in range(3)]]


def test_missing_values_are_in_no_histogram_cell(spark):
    rows = [(0.0, None), (10.0, 1.0), (None, 2.0), (None, None)]
    cells = binned_pair_histograms(spark.createDataFrame(rows, "a double, b double"), ["a", "b"], bins=10)
    assert sorted(map(tuple, cells.collect())) == [
        ("a", "a", 1, 1, 1), ("a", "a", 10, 10, 1), ("a", "b", 10, 1, 1), ("b", "b", 1, 1, 1), ("b", "b", 10, 10, 1)
    ]
