"""Episodes, room paths, delays and channel profiles against plain restatements."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from homesignal.operators.episodes import join_episodes
from homesignal.operators.shapes import match_shapes
from homesignal.plans import gas_quality, routines
from homesignal.sources.schemas import GAS_CHANNELS, ROOMS
from tests import bruteforce
from tests.compare import assert_same


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def scored(small):
    return bruteforce.detect_events(small)


def episodes_by_loop(rows):
    """(unit, first id, start, end, readings) of each episode, reading by reading."""
    found, last = [], None
    for unit, ts, reading_id, event in sorted(rows):
        goes_on = last and last[0] == unit and last[2] and ts - last[1] <= 1800
        if event and goes_on:
            found[-1][3:] = ts, found[-1][4] + 1
        elif event:
            found.append([unit, reading_id, ts, ts, 1])
        last = unit, ts, event
    return sorted(map(tuple, found))


def test_episodes_of_made_up_rows(spark):
    """Random flags around several midnights, with ties, silences and days without rows."""
    rng = np.random.default_rng(3)
    rows = []
    for unit in (1, 2, 3):
        ts = 86_400 * 9 - 20_000
        for i in range(700):
            ts += int(rng.choice([0, 60, 600, 1800, 1801, 90_000], p=[0.1, 0.4, 0.3, 0.1, 0.09, 0.01]))
            rows.append((unit, ts, 1000 * unit + i, int(rng.random() < (0.6, 1, 0.9)[unit - 1])))
    table = spark.createDataFrame(rows, "unit_id long, s long, reading_id long, event int").selectExpr("*", "timestamp_seconds(s) AS ts")
    found = join_episodes(table, "event", 1800).selectExpr("unit_id", "first_id", "unix_seconds(started_at)", "unix_seconds(ended_at)", "n_readings")
    assert sorted(map(tuple, found.collect())) == episodes_by_loop(rows)


def test_activity_episodes(spark, small, scored):
    seconds = scored.ts.astype("int64") // 10**3 / 1e6 if scored.ts.dt.unit == "ns" else scored.ts.astype("int64") / 1e6
    want = episodes_by_loop(zip(scored.unit_id, seconds, scored.reading_id, scored.event))
    got = routines.activity_episodes(spark, small).collect()
    assert sorted((r.unit_id, r.first_reading_id, r.n_readings) for r in got) == [(u, i, n) for u, i, _, _, n in want]
    assert {r.first_reading_id: r.duration_s for r in got} == pytest.approx({i: b - a for _, i, a, b, _ in want})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unusual_room_paths(spark, data_dir, tmp_path, scale):
    root = os.path.join(data_dir, scale)
    rooms = defaultdict(set)
    for row in pd.read_parquet(f"{root}/presence_readings.parquet").itertuples():
        ts = pd.Timestamp(row.ts).tz_localize(None) if pd.Timestamp(row.ts).tzinfo is None else pd.Timestamp(row.ts).tz_convert("UTC").tz_localize(None)
        rooms[row.unit_id, ts] |= {r for r in ROOMS if not pd.isna(getattr(row, r)) and getattr(row, r) != 0}
    days, moves, last = defaultdict(list), Counter(), None
    for (unit, ts), seen in sorted(rooms.items(), key=lambda item: item[0]):
        if len(seen) > 1:
            continue
        here = unit, ts.date(), next(iter(seen), "none")
        if last and last[:2] == here[:2] and last[2] != here[2]:
            days[here[:2]].append((unit, last[2], here[2]))
            moves[unit, last[2], here[2]] += 1
        last = here
    leaving = Counter()
    for (unit, a, _), n in moves.items():
        leaving[unit, a] += n
    p = {m: n / leaving[m[:2]] for m, n in moves.items()}
    want = {day: (len(m), sum(-math.log(p[x]) for x in m) / len(m), min(p[x] for x in m)) for day, m in days.items()}
    path = str(tmp_path / "moves")
    got = {(r.unit_id, r.date): (r.moves, r.surprise, r.rarest_p) for r in routines.unusual_room_paths(spark, root, path).collect()}
    assert got.keys() == want.keys()
    for day in want:
        assert got[day] == pytest.approx(want[day], abs=1e-9)
    assert {(r.unit_id, r["from"], r["to"]): r.p for r in spark.read.parquet(path).collect()} == pytest.approx(p)


def test_response_delay(spark):
    """A made-up home whose score follows the kitchen by 40 minutes and precedes the hallway by 20."""
    rng = np.random.default_rng(5)
    kitchen = rng.random(400) < 0.3
    bins = range(12, 388)
    frames = [(1, 600 * b + s, int(kitchen[b]), int(kitchen[b - 6]), 0, None) for b in bins for s in (0, 300) if b % 50]
    scores = [(1, 600 * b + 7 * s, float(kitchen[b - 4]) + 0.1 * rng.random()) for b in bins for s in (1, 2)] + [(1, 90, None), (2, 90, 1.0)]
    at = "timestamp_seconds(s) AS ts"
    motion = spark.createDataFrame(frames, "unit_id long, s long, kitchen int, hallway int, bathroom int, bedroom int")
    motion = motion.selectExpr("unit_id", at, "kitchen", "hallway", "bathroom", "bedroom", "2 AS living_room")
    scored = spark.createDataFrame(scores, "unit_id long, s long, t2 double").selectExpr("unit_id", at, "t2")
    got = {r.room: r for r in routines.response_delay(scored, motion).collect()}
    assert {room: r.delay_min for room, r in got.items()} == {"kitchen": 40, "hallway": -20}

    gas = pd.DataFrame(scores, columns=["unit", "s", "t2"]).query("unit == 1").dropna().assign(bin=lambda d: d.s // 600 - 4).groupby("bin").t2.mean()
    seen = pd.DataFrame(frames).assign(bin=lambda d: d[1] // 600).groupby("bin")[2].mean()
    common = pd.concat([gas, seen], axis=1, join="inner")
    assert (got["kitchen"].r, got["kitchen"].n_bins) == (pytest.approx(common.corr().iloc[0, 1]), len(common))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_channel_profile_trend(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    g = bruteforce.readings(root)
    g["date"] = g.ts.dt.tz_localize(None).dt.date
    by_unit = {unit: rows for unit, rows in g.groupby("unit_id")}
    got = gas_quality.channel_profile_trend(spark, root).collect()
    assert len(got) == 9 * len(g[["unit_id", "date"]].drop_duplicates())
    assert {r.channel for r in got} == set(GAS_CHANNELS)
    for row in got:
        rows = by_unit[row.unit_id]
        age = [(row.date - d).days for d in rows.date]
        values = np.sort(rows[row.channel].astype(float).to_numpy()[[0 <= a < 7 for a in age]])
        values = values[~np.isnan(values)]
        assert row.n == len(values)
        for share, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            if not len(values):
                assert value is None
                continue
            low, high = np.searchsorted(values, value) + 1, np.searchsorted(values, value, side="right")
            rank, off = math.ceil(round(share * len(values), 9)), 0.01 * len(values)
            assert low <= high and low - off <= rank <= high + off


def test_odd_days_lie_far_from_recurring_shapes(spark):
    """Made-up curves of six kinds with some noise, and two days unlike all others."""
    rng = np.random.default_rng(7)
    kinds = [[float(h // 4 == kind) for h in range(24)] for kind in range(6)]
    curves = [(i, [x * 0.9 + 0.05 * rng.random() for x in kinds[i % 6]]) for i in range(240)]
    curves += [(1000, [float(h % 2) for h in range(24)]), (1001, [0.8] * 24)]
    shapes, matched = match_shapes(spark.createDataFrame(curves, "id long, curve array<double>"), 6, 24)
    got = {r.id: r for r in matched.collect()}
    assert len(got) == len(curves) and {r.id for r in sorted(got.values(), key=lambda r: -r.distance)[:2]} == {1000, 1001}
    assert len({got[i].shape for i in range(6)}) == 6 and all(got[i].shape == got[i % 6].shape for i in range(240))
    for shape in shapes.collect():
        own = np.array([curve for i, curve in curves if got[i].shape == shape.shape])
        assert shape["values"] == pytest.approx(own.mean(axis=0))
        assert [r.distance for i, r in sorted(got.items()) if r.shape == shape.shape] == pytest.approx(np.linalg.norm(own - own.mean(axis=0), axis=1))


def test_few_different_curves_are_their_own_shapes(spark):
    table = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(9)], "id long, curve array<double>")
    shapes, matched = match_shapes(table, 6, 2)
    assert shapes.count() == 3 and matched.count() == 9 and matched.where("distance > 1e-12").isEmpty()
    assert match_shapes(table.limit(0), 6, 2)[1].collect() == []


def test_daily_curves(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flags = " + ".join(f"coalesce({r}, 0)" for r in ROOMS)
    hours = ", ".join(f"coalesce(avg(CAST({flags} > 0 AS INT)) FILTER (WHERE hour(ts AT TIME ZONE 'UTC') = {h}), 0)" for h in range(24))
    sql = f"SELECT unit_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, [{hours}] AS curve FROM (SELECT DISTINCT * FROM presence_readings) GROUP BY ALL"
    assert_same(routines.daily_curves(spark, root), root, sql)
