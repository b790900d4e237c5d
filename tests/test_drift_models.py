"""Drift models from daily summaries against models fitted on the readings themselves."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from homesignal.plans import drift
from homesignal.sources.models import load_model
from homesignal.sources.schemas import GAS_CHANNELS, ROOMS
from tests import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    """A table folder and the smoothed complete readings of its homes' empty days."""
    root = os.path.join(data_dir, request.param)
    flags = " + ".join(f"coalesce({r}, 0)" for r in ROOMS)
    empty = duckdb.sql(
        f"""SELECT unit_id, CAST(epoch_us(ts) // 86400000000 AS BIGINT) AS day FROM read_parquet('{root}/presence_readings.parquet')
        GROUP BY ALL HAVING max({flags}) <= 0"""
    ).df()
    g = bruteforce.readings(root)
    g[GAS_CHANNELS] = g[GAS_CHANNELS].astype(float)
    g["day"] = (g.ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(days=1)
    return root, bruteforce.smooth(g.merge(empty, on=["unit_id", "day"]), ["unit_id", "day"]).dropna(subset=GAS_CHANNELS)


def components(rows):
    """Eigenvalues and vectors of the standardized rows, largest first."""
    x = rows[GAS_CHANNELS].to_numpy()
    sd = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0, ddof=1), np.inf)
    values, vectors = np.linalg.eigh(np.cov(((x - x.mean(axis=0)) / sd).T))
    return values[::-1], vectors[:, ::-1]


def day(date):
    return (pd.Timestamp(date) - pd.Timestamp(0)).days


def test_rolling_models_equal_models_of_the_readings(spark, case, tmp_path):
    root, rows = case
    saved = str(tmp_path / "models")
    found = drift.rolling_noise_model(spark, root, models_path=saved).toPandas()
    want = [d for d in range(rows.day.min() + 1, rows.day.max() + 9) if rows.day.between(d - 8, d - 1).sum() >= 10]
    assert sorted(map(day, found.as_of.unique())) == want
    for as_of, model in found.groupby("as_of"):
        used = rows[rows.day.between(day(as_of) - 8, day(as_of) - 1)]
        values, vectors = components(used)
        wide = model.pivot(index="channel", columns="component", values="loading").loc[GAS_CHANNELS].to_numpy()
        assert set(model.n_rows) == {len(used)} and len(model) == 81
        assert model.groupby("component").eigenvalue.first().to_numpy() == pytest.approx(values, abs=1e-8)
        for j in range(9):
            apart = np.delete(np.abs(values - values[j]), j).min()
            if apart > 1e-4:
                assert abs(wide[:, j] @ vectors[:, j]) == pytest.approx(1, abs=1e-6)
                assert wide[np.argmax(np.abs(wide[:, j])), j] > 0
    loaded = load_model(spark, f"{saved}/as_of={as_of}", GAS_CHANNELS)
    assert loaded.loadings == pytest.approx(wide)


def test_ageing_equals_angles_between_periods(spark, case):
    root, rows = case
    want = {}
    for unit, own in rows.groupby("unit_id"):
        days = np.unique(own.day)
        periods = [own[own.day.isin(p)] for p in np.split(days, np.flatnonzero(np.diff(days) > 1) + 1)]
        periods = [p for p in periods if len(p) >= 10 and (np.ptp(p[GAS_CHANNELS].to_numpy(), axis=0) > 0).any()]
        for a, b in zip(periods, periods[1:]):
            cosine = abs(components(a)[1][:, 0] @ components(b)[1][:, 0])
            want[unit, a.day.min(), b.day.min()] = len(a), len(b), np.degrees(np.arccos(min(cosine, 1)))
    got = {(r.unit_id, day(r.from_day), day(r.to_day)): (r.from_rows, r.to_rows, r.angle_deg) for r in drift.noise_model_ageing(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, found in got.items():
        assert found == pytest.approx(want[key], abs=1e-3)


def test_a_turned_drift_is_measured(spark):
    """Two made-up periods whose only moving channels change."""
    from homesignal.operators.daily_moments import daily_moments, from_moments

    rng = np.random.default_rng(0)
    rows = []
    for date, moving in (("2026-01-05", [0, 1]), ("2026-01-08", [1, 2])):
        for i in range(50):
            x = np.full(9, 0.1)
            x[moving] = rng.normal()
            rows.append((1, pd.Timestamp(f"{date} 00:{i:02d}", tz="UTC").to_pydatetime(), *map(float, x)))
    table = spark.createDataFrame(rows, ["unit_id", "ts", *GAS_CHANNELS])
    summaries = daily_moments(table, GAS_CHANNELS)
    axes = from_moments(summaries, GAS_CHANNELS, ["date"], drift.DIRECTION_FIELDS, drift._drift_direction).collect()
    first, second = (np.abs(r["axis"]) for r in sorted(axes, key=lambda r: r["date"]))
    assert first == pytest.approx([0.5**0.5] * 2 + [0] * 7) and first @ second == pytest.approx(0.5)
