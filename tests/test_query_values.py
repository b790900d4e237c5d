"""Results of jobs on gas events and motion against SQL over independently computed scores."""

import os

import numpy as np
import pytest

from homesignal.operators.asof import latest_before
from homesignal.operators.profiles import pairwise_correlation
from homesignal.plans import crosscheck, events, gas_quality, ingest, presence
from homesignal.sources import tables
from homesignal.sources.schemas import GAS_CHANNELS, ROOMS
from tests import bruteforce
from tests.compare import assert_same

FLAGS = " + ".join(f"coalesce({r}, 0)" for r in ROOMS)
WITH_FRAMES = f"WITH f AS (SELECT DISTINCT * FROM presence_readings), m AS (SELECT *, {FLAGS} AS flags FROM f)"
DAY = "CAST(ts AT TIME ZONE 'UTC' AS DATE)"
HOUR = "CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER)"


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def scored(small):
    return bruteforce.detect_events(small)


def test_hourly_events(spark, small, scored):
    sql = f"SELECT unit_id, {DAY} AS date, {HOUR} AS hour, count(*) AS n_readings, sum(event) AS n_events FROM scored GROUP BY ALL"
    assert_same(events.hourly_events(spark, small), small, sql, scored=scored)


def test_event_hour_profile(spark, small, scored):
    sql = f"""
    WITH d AS (SELECT unit_id, count(DISTINCT {DAY}) AS days FROM scored GROUP BY 1),
    e AS (SELECT unit_id, {HOUR} AS hour, sum(event) AS n FROM scored GROUP BY ALL)
    SELECT unit_id, hour, days, coalesce(n, 0) AS events, coalesce(n, 0) / days AS mean_events
    FROM (SELECT *, unnest(range(24)) AS hour FROM d) LEFT JOIN e USING (unit_id, hour)"""
    assert_same(events.event_hour_profile(spark, small), small, sql, scored=scored)


def test_outlier_map(spark, small, scored):
    hours = ", ".join(f"count(*) FILTER (WHERE t2 > 6.0756 AND {HOUR} = {h}) AS h{h:02d}" for h in range(24))
    sql = f"SELECT {DAY} AS date, {hours} FROM scored WHERE {DAY} BETWEEN '2026-01-12' AND '2026-02-07' GROUP BY 1"
    assert_same(events.recognize_activity_outlier_rule(spark, small), small, sql, scored=scored.fillna({"t2": -1.0}))


def test_compare_with_motion(spark, small, scored):
    sql = f"""{WITH_FRAMES},
    g AS (SELECT unit_id, {DAY} AS d, {HOUR} AS h, sum(event) AS e FROM scored GROUP BY ALL),
    a AS (SELECT unit_id, {DAY} AS d, {HOUR} AS h, sum(flags) AS a FROM m GROUP BY ALL),
    c AS (SELECT unit_id, count(*) AS hours, count(*) FILTER (WHERE e > 0 AND a > 0) AS tp, count(*) FILTER (WHERE e > 0 AND a = 0) AS fp,
      count(*) FILTER (WHERE e = 0 AND a > 0) AS fn, count(*) FILTER (WHERE e = 0 AND a = 0) AS tn,
      CASE WHEN stddev_samp(e) > 0 AND stddev_samp(a) > 0 THEN corr(e, a) END AS r
      FROM g JOIN a USING (unit_id, d, h) GROUP BY 1)
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"""
    assert_same(crosscheck.compare_with_motion(spark, small), small, sql, scored=scored)


LATEST = """, pairs AS (SELECT s.reading_id, max(m.ts) AS at FROM scored s JOIN m ON m.unit_id = s.unit_id AND m.ts <= s.ts
  AND m.ts >= s.ts - INTERVAL 600 SECOND GROUP BY 1)"""


def test_event_room_attribution(spark, small, scored):
    rooms = " UNION ".join(
        f"SELECT s.unit_id, s.reading_id, '{r}' AS room FROM scored s JOIN pairs p USING (reading_id) JOIN m ON m.unit_id = s.unit_id AND m.ts = p.at WHERE {r} IN (1, 2)"
        for r in ROOMS
    )
    sql = f"""{WITH_FRAMES}{LATEST}, r AS ({rooms})
    SELECT s.unit_id, coalesce(room, 'none') AS room, count(*) AS n_events
    FROM scored s LEFT JOIN r USING (reading_id) WHERE s.event = 1 GROUP BY ALL"""
    assert_same(crosscheck.event_room_attribution(spark, small), small, sql, scored=scored)


def test_scores_benchmarked_with_motion(spark, small, scored):
    sql = f"""{WITH_FRAMES}{LATEST},
    k AS (SELECT s.unit_id, s.reading_id, any_value(s.t2) AS t2, bool_or(m.flags > 0) AS act
      FROM scored s JOIN pairs p USING (reading_id) JOIN m ON m.unit_id = s.unit_id AND m.ts = p.at GROUP BY 1, 2),
    won AS (SELECT a.unit_id, avg(CASE WHEN a.t2 > i.t2 THEN 1.0 WHEN a.t2 = i.t2 THEN 0.5 ELSE 0.0 END) AS auc
      FROM k a JOIN k i USING (unit_id) WHERE a.act AND NOT i.act GROUP BY 1)
    SELECT unit_id, count(*) FILTER (WHERE act) AS active, count(*) FILTER (WHERE NOT act) AS inactive, any_value(auc) AS auc,
      avg(CAST(t2 < 1 AS INT)) FILTER (WHERE act) AS inlier_tpr, avg(CAST(t2 < 1 AS INT)) FILTER (WHERE NOT act) AS inlier_fpr,
      avg(CAST(t2 > 6.0756 AS INT)) FILTER (WHERE act) AS outlier_tpr, avg(CAST(t2 > 6.0756 AS INT)) FILTER (WHERE NOT act) AS outlier_fpr
    FROM k LEFT JOIN won USING (unit_id) GROUP BY 1"""
    assert_same(crosscheck.benchmark_scores_with_motion(spark, small), small, sql, scored=scored.dropna(subset=["t2"]))


def test_unit_daily_report(spark, small, scored):
    sql = f"""{WITH_FRAMES},
    g AS (SELECT unit_id, {DAY} AS day, count(*) AS gas_rows, sum(event) AS events FROM scored GROUP BY ALL),
    p AS (SELECT unit_id, {DAY} AS day, count(*) AS frames, count(*) FILTER (WHERE flags > 0) AS active_frames,
      count(DISTINCT {HOUR}) FILTER (WHERE flags > 0) AS active_hours FROM m GROUP BY ALL)
    SELECT unit_id, day, unit_code, coalesce(gas_rows, 0) AS gas_rows, coalesce(events, 0) AS events, coalesce(frames, 0) AS frames,
      coalesce(active_frames, 0) AS active_frames, coalesce(active_hours, 0) AS active_hours
    FROM g FULL JOIN p USING (unit_id, day) JOIN units USING (unit_id)"""
    assert_same(crosscheck.unit_daily_report(spark, small), small, sql, scored=scored)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inactivity_alerts(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    # Declared time is counted minute by minute of change: between neighbouring limits of periods it is all or nothing.
    sql = f"""{WITH_FRAMES},
    pts AS (SELECT unit_id, ts FROM m WHERE flags > 0 UNION SELECT unit_id, min(ts) FROM m GROUP BY 1 UNION SELECT unit_id, max(ts) FROM m GROUP BY 1),
    q AS (SELECT * FROM (SELECT unit_id, lag(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS a, ts AS b FROM pts) WHERE b - a > INTERVAL 12 HOUR),
    ab AS (SELECT * FROM unit_absences WHERE ends_at > starts_at),
    cuts AS (SELECT unit_id, a, a AS c FROM q UNION SELECT unit_id, a, b FROM q
      UNION SELECT q.unit_id, a, starts_at FROM q JOIN ab USING (unit_id) WHERE starts_at > a AND starts_at < b
      UNION SELECT q.unit_id, a, ends_at FROM q JOIN ab USING (unit_id) WHERE ends_at > a AND ends_at < b),
    parts AS (SELECT unit_id, a, c, lead(c) OVER (PARTITION BY unit_id, a ORDER BY c) AS d FROM cuts),
    free AS (SELECT unit_id, a, sum(epoch_us(d) - epoch_us(c)) / 1e6 AS s FROM parts p WHERE d IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ab WHERE ab.unit_id = p.unit_id AND starts_at <= c AND ends_at >= d) GROUP BY ALL)
    SELECT q.unit_id, q.a AS quiet_from, q.b AS quiet_to, (epoch_us(b) - epoch_us(q.a)) / 1e6 AS quiet_s,
      (SELECT count(*) FROM m WHERE m.unit_id = q.unit_id AND m.ts > q.a AND m.ts < q.b) AS frames,
      coalesce(s, 0) AS undeclared_s, coalesce(s, 0) > 43200 AS alert
    FROM q LEFT JOIN free ON free.unit_id = q.unit_id AND free.a = q.a"""
    assert_same(crosscheck.inactivity_alerts(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_baseline_split(spark, data_dir, scratch, scale):
    root, path = os.path.join(data_dir, scale), os.path.join(scratch, "split")
    sql = f"""{WITH_FRAMES},
    g AS (SELECT reading_id, arg_max(unit_id, received_at) AS unit_id, arg_max(ts, received_at) AS ts FROM gas_readings GROUP BY 1),
    d AS (SELECT unit_id, {DAY} AS date, count(*) AS n_readings FROM g GROUP BY ALL),
    p AS (SELECT unit_id, {DAY} AS date, count(*) AS frames, count(*) FILTER (WHERE flags > 0) AS active_frames FROM m GROUP BY ALL)
    SELECT unit_id, date, n_readings, coalesce(frames, 0) AS frames, coalesce(active_frames, 0) AS active_frames,
      CASE WHEN frames > 0 AND active_frames = 0 THEN 'baseline' ELSE 'monitored' END AS part
    FROM d LEFT JOIN p USING (unit_id, date)"""
    result = crosscheck.split_baseline_from_monitored(spark, root, path)
    assert_same(result, root, sql)
    for part in ["baseline", "monitored"]:
        expected = sum(r.n_readings for r in result.where(f"part = '{part}'").collect())
        assert expected == 0 or spark.read.parquet(f"{path}/part={part}").count() == expected


def test_home_exports_match_columns_by_name(spark, scratch):
    folder = os.path.join(scratch, "home exports")
    names = ["ts", *GAS_CHANNELS]
    values = dict(zip(names, ["2026-01-05T00:00:00.000001Z", "0.1", "", "NaN", *"4567", "20.123456789012345", "55"]))
    for unit, header in {7: names, 9007199254740993: ["note", *reversed(names)], 8: names}.items():
        os.makedirs(f"{folder}/unit_id={unit}")
        with open(f"{folder}/unit_id={unit}/part.csv", "w") as f:
            line = ",".join(values.get(c, "x") for c in header)
            # A note may read like a column's name.
            f.write("\n".join([",".join(header), line, line.replace("x", "ts")]) + "\n")
    got = ingest.import_home_exports(spark, folder, os.path.join(scratch, "readings")).collect()
    assert sorted(r.unit_id for r in got) == [7, 7, 8, 8, 9007199254740993, 9007199254740993]
    for r in got:
        assert r.ts.microsecond == 1 and r.r1 == 0.1 and r.r2 is None and np.isnan(r.r3)
        assert (r.r4, r.temp_c, r.humidity_pct) == (4.0, 20.123456789012345, 55.0)


def test_home_exports_read_and_parse_each_line_once(spark, scratch):
    # Made-up export with blank, short and unreadable lines, and its header repeated further down.
    names = ["ts", *GAS_CHANNELS]
    lines = ["", ",".join(names), "", "2026-01-05T00:00:00.000001Z,1", "never,x,2", ",".join(names)]
    os.makedirs(f"{scratch}/unit_id=7")
    with open(f"{scratch}/unit_id=7/part.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    read = tables.home_exports(spark, scratch)
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1
    assert len([line for line in plan.splitlines() if line.endswith("] text")]) == 1
    got = sorted((r.ts is not None, r.r1, r.r2) for r in read.where("unit_id = 7").fillna(0.0).collect())
    assert got == [(False, 0, 0), (False, 0, 2), (True, 1, 0)]


def test_noise_model_fit(spark, small):
    g = bruteforce.readings(small)
    axis = bruteforce.baseline_axis(g)
    base = g[(g.ts >= "2026-02-09") & (g.ts <= "2026-02-17")].copy()
    base["day"] = base.ts.dt.date
    base = bruteforce.smooth(base, ["unit_id", "day"]).dropna(subset=GAS_CHANNELS)
    got = {r.unit_id: r for r in events.noise_model_fit_per_unit(spark, small).collect()}
    assert got.keys() == set(base.unit_id)
    for unit, rows in base.groupby("unit_id"):
        x = rows[GAS_CHANNELS].to_numpy(float)
        sd = x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(9)
        assert got[unit].n == len(x)
        if not (sd > 0).any():
            assert got[unit].shared_share is None and got[unit].own_share is None
            continue
        z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0)
        total = z.var(axis=0, ddof=1).sum()
        assert got[unit].shared_share == pytest.approx((z @ axis).var(ddof=1) / total)
        assert got[unit].own_share == pytest.approx(np.linalg.eigvalsh(np.cov(z.T))[-1] / total)


def test_latest_before_limits_and_ties(spark):
    rows = spark.createDataFrame([(1, 600, "edge"), (1, 601, "late"), (1, 1300, "tie"), (2, 0, "other")], "unit_id long, s long, name string")
    series = spark.createDataFrame([(1, 0, 5), (1, 1300, 6), (1, 1301, 7)], "unit_id long, s long, v int")
    ts = "unit_id", "timestamp_seconds(s) AS ts"
    found = latest_before(rows.selectExpr(*ts, "name"), series.selectExpr(*ts, "v"), 600)
    assert {r.name: r.latest and r.latest.v for r in found.collect()} == {"edge": 5, "late": None, "tie": 6, "other": None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_correlations(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    clean = bruteforce.readings(root)
    got = gas_quality.gas_channel_correlation(spark, root).collect()
    assert len(got) == 36 * clean.unit_id.nunique()
    for r in got:
        pair = clean.loc[clean.unit_id == r.unit_id, [r.x, r.y]].astype(float).dropna().to_numpy()
        assert r.n == len(pair)
        varies = len(pair) > 1 and (np.ptp(pair, axis=0) > 0).all()
        assert (r.r is not None) == varies
        assert r.r is None or r.r == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)


def test_correlation_of_odd_rows(spark):
    rows = [(1, 1.0, 2, 5.0), (1, 2.0, 4, 5.0), (1, None, 9, 5.0), (1, 4.0, None, 5.0), (None, 1.0, 1, None), (None, 3.0, 0, None)]
    df = spark.createDataFrame(rows, "k int, a double, b int, c double")
    found = pairwise_correlation(df, ["a", "b", "c"], by=["k"])
    assert found._jdf.queryExecution().optimizedPlan().toString().count("covar_samp(") == 1
    rounded = lambda found: {(*r[:-2], r.n, r.r and round(r.r, 9)) for r in found.collect()}
    nothing = {(None, "a", "c", 0, None), (None, "b", "c", 0, None)}
    assert rounded(found) == {(1, "a", "b", 2, 1), (1, "a", "c", 3, None), (1, "b", "c", 3, None), (None, "a", "b", 2, -1)} | nothing
    none = df.where("k > 1")
    assert pairwise_correlation(none, ["a", "b"], by=["k"]).count() == 0
    assert rounded(pairwise_correlation(none, ["a", "b"])) == {("a", "b", 0, None)}
    # With all rows taken for each side, the third value of b counts towards its spread.
    assert rounded(pairwise_correlation(df.where("k = 1"), ["a", "b"], complete_pairs=False)) == {("a", "b", 2, round(1 / (7 / 3 * 13) ** 0.5, 9))}


def test_earliest_readings(spark, small):
    sql = """WITH g AS (SELECT reading_id, arg_max(unit_id, received_at) AS unit_id, arg_max(ts, received_at) AS ts FROM gas_readings GROUP BY 1)
    SELECT unit_id, reading_id, ts, row_number() OVER (PARTITION BY unit_id ORDER BY ts, reading_id) AS pos FROM g QUALIFY pos <= 10"""
    assert_same(gas_quality.earliest_readings_per_unit(spark, small).select("unit_id", "reading_id", "ts", "pos"), small, sql)


def test_ingested_frames_are_distinct(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    assert_same(ingest.ingest_presence_readings(spark, root, os.path.join(scratch, "frames")), root, "SELECT DISTINCT * FROM presence_readings")


def test_room_pair_histograms(spark, small):
    padded = presence.PAD_PRESENCE_MIDNIGHT_SQL
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, {a} AS value_x, {b} AS value_y, count(*) AS n FROM p GROUP BY ALL"
        for i, a in enumerate(ROOMS)
        for b in ROOMS[i:]
    )
    assert_same(presence.presence_pair_histograms(spark, small), small, f"WITH p AS ({padded}) {pairs}")
