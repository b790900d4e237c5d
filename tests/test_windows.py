"""Hand cases and invariants of smoothing, T² scoring and labelling."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from homesignal.operators.deliveries import latest_delivery, latest_of_undecided, undecided_keys
from homesignal.operators.hotelling import OUTLIER_LIMIT, flag_events, hotelling_limit, rolling_t2, window_t2
from homesignal.operators.leading import leading_distance
from homesignal.operators.ordering import TASK_ROWS, day_blocks, number_rows, overlapping_chunks, spread
from homesignal.operators.scaling import noted_moments, pooled_moments
from homesignal.operators.smoothing import frame_medians, complete_medians, daily_rolling_median, rolling_median

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def series(spark, values, unit=1, step_min=1, start=T0, cols=("v",)):
    rows = []
    for i, v in enumerate(values):
        vals = v if isinstance(v, (list, tuple)) else (v,)
        rows.append((unit, i, start + dt.timedelta(minutes=step_min * i), *[None if x is None else float(x) for x in vals]))
    schema = "unit_id long, reading_id long, ts timestamp, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("chunk_rows", [6, 7, 4096])
def test_median_frame_is_six_before_five_after(spark, chunk_rows):
    df = series(spark, range(1, 15))
    out = rolling_median(df, ["v"], chunk_rows=chunk_rows).orderBy("seq").select("v").collect()
    assert [r.v for r in out] == [3.5, 4, 4.5, 5, 5.5, 6, 6.5, 7.5, 8.5, 9, 9.5, 10, 10.5, 11]


def test_median_skips_nulls_and_nan(spark):
    df = series(spark, [1, None, float("nan"), 3]).withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    assert [r.v for r in rolling_median(df, ["v"]).collect()] == [2, 2, 2, 2]


@pytest.mark.parametrize("size", [6, 40, 4096])
def test_blocks_of_days_give_the_same_medians(spark, size):
    # Some days hold one reading, so frames reach over several days; long gaps leave frames without a value.
    rng = np.random.default_rng(11)
    values = [[None if rng.random() < 0.2 or 60 < i < 90 else v, w] for i, (v, w) in enumerate(rng.normal(size=(200, 2)).tolist())]
    dense, sparse = series(spark, values[:120], step_min=97, cols=("v", "w")), series(spark, values[:80], unit=2, step_min=1500, cols=("v", "w"))
    df = dense.unionByName(sparse)
    days = day_blocks(df, ["unit_id"], size=size, before=6, after=5)
    got = complete_medians(df, days, ["v", "w"], 200).orderBy("unit_id", "block", "place").drop("block", "place").collect()
    wanted = rolling_median(df, ["v", "w"]).where("v is not null and w is not null").orderBy("unit_id", "seq")
    assert got == wanted.select(*df.columns).collect()


def test_blocks_note_the_moments_of_their_rows(spark):
    rng = np.random.default_rng(11)
    # The last readings of the second home have no value in one channel.
    rows = [[a, 5.0] for a in rng.normal(100, 3, size=300)]
    df = series(spark, rows, step_min=60, cols=("v", "w"))
    df = df.unionByName(series(spark, [*rows[:40], *[[1.0, None]] * 60], unit=2, step_min=60, cols=("v", "w")))
    days = day_blocks(df, ["unit_id"], size=50, before=6, after=5)
    smoothed = complete_medians(df, days, ["v", "w"], 400, moments=True).cache()
    noted, pooled = noted_moments(smoothed, ["v", "w"]), pooled_moments(smoothed, ["v", "w"])
    assert 300 < noted.n == pooled.n < 400 and smoothed.where("moments is not null").count() < 10
    np.testing.assert_allclose(noted.mean, pooled.mean, rtol=1e-13)
    np.testing.assert_allclose(noted.cov, pooled.cov, rtol=1e-11)
    assert noted.std[1] == 0.0
    assert noted_moments(smoothed.where("false"), ["v", "w"]).n == 0


def test_tasks_are_sized_by_rows(spark):
    assert spread(spark.range(10), ["id"], 5 * TASK_ROWS).rdd.getNumPartitions() == 6


def test_daily_median_moves_and_sorts_rows_once(spark, capsys):
    daily_rolling_median(series(spark, range(5)), ["v"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


def test_deliveries_are_sorted_once(spark, capsys):
    df = series(spark, range(5)).withColumn("received_at", F.col("ts"))
    latest_delivery(df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1


def test_only_undecided_deliveries_are_shuffled(spark, capsys):
    # Made-up deliveries: 2 comes twice, 3 and 5 never with a version, and two have no key.
    rows = [(1, 10, 1.0), (2, 10, 2.0), (2, 11, 2.5), (3, None, 3.0), (4, 12, None), (5, None, 5.0), (5, None, 5.5), (None, 1, 6.0), (None, 2, 7.0)]
    df = spark.createDataFrame(rows, "reading_id long, received_at int, v double")
    undecided = undecided_keys(df)
    assert sorted(r.reading_id for r in undecided.collect()) == [2, 3, 5]
    got = latest_of_undecided(df, undecided)
    assert sorted(map(str, got.collect())) == sorted(map(str, latest_delivery(df).collect()))

    latest_of_undecided(df, spark.createDataFrame([(2,)], "reading_id long")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("rows", [0, 1, 7, 1100])
@pytest.mark.parametrize("before, after", [(6, 5), (0, 0), (3, 1)])
def test_frame_medians_skip_missing_values(rows, before, after):
    rng = np.random.default_rng(rows)
    values = rng.normal(size=(rows, 3))
    values[rng.random(values.shape) < 0.1] = np.nan
    values[rows // 2 : rows // 2 + 20, 1] = np.nan
    got = frame_medians(values, before, after)
    assert got.shape == values.shape
    for i in range(rows):
        for c in range(3):
            frame = values[max(i - before, 0) : i + after + 1, c]
            frame = frame[~np.isnan(frame)]
            assert got[i, c] == np.median(frame) if len(frame) else np.isnan(got[i, c])


def test_daily_median_restarts_each_day(spark):
    rows = [
        (1, 1, dt.datetime(2026, 1, 11, 1, tzinfo=dt.timezone.utc), 1.0),
        (1, 2, dt.datetime(2026, 1, 11, 2, tzinfo=dt.timezone.utc), 3.0),
        (1, 3, dt.datetime(2026, 11, 1, 1, tzinfo=dt.timezone.utc), 10.0),
        (1, 4, dt.datetime(2026, 11, 1, 2, tzinfo=dt.timezone.utc), 30.0),
    ]
    df = spark.createDataFrame(rows, "unit_id long, reading_id long, ts timestamp, v double")
    out = daily_rolling_median(df, ["v"]).orderBy("reading_id").collect()
    assert [r.v for r in out] == [2, 2, 20, 20]


def test_numbering_spans_days_and_units(spark):
    a = series(spark, range(50), unit=1, step_min=97)
    b = series(spark, range(30), unit=2, step_min=61)
    out = number_rows(a.unionByName(b), ["unit_id"]).collect()
    for u, n in [(1, 50), (2, 30)]:
        seqs = sorted((r.seq, r.ts) for r in out if r.unit_id == u)
        assert [s for s, _ in seqs] == list(range(n))
        assert [t for _, t in seqs] == sorted(t for _, t in seqs)


def test_chunks_carry_context(spark):
    df = spark.range(20).withColumnRenamed("id", "seq")
    rows = overlapping_chunks(df, "seq", size=8, before=3, after=2).collect()
    chunk1 = sorted(r.seq for r in rows if r.chunk == 1)
    assert chunk1 == [5, 6, 7, *range(8, 16), 16, 17]


def hand_history(spark, x, unit=1):
    hist = [(2, 0, 0), (-2, 0, 0), (0, 1, 0), (0, -1, 0)]
    return series(spark, [*hist, x], unit=unit, cols=("a", "b", "c"))


@pytest.mark.parametrize(
    "x, t2, label",
    [((1, 0, 0), 0.375, 1), ((2, 1, 0), 3.0, 0), ((1, 0, 9), 0.375, 1), ((0, 0, 9), 0.0, 1)],
)
def test_t2_hand_cases(spark, x, t2, label):
    df = hand_history(spark, x)
    out = flag_events(rolling_t2(df, ["a", "b", "c"], history=4), history=4).orderBy("seq").collect()
    assert out[-1].t2 == pytest.approx(t2, abs=1e-12)
    assert out[-1].event == label
    assert [r.t2 for r in out[:-1]] == [None] * 4
    assert [r.history_rows for r in out] == [0, 1, 2, 3, 4]


def test_constant_history_gives_null(spark):
    df = series(spark, [(1, 1, 1)] * 5, cols=("a", "b", "c"))
    out = flag_events(rolling_t2(df, ["a", "b", "c"], history=4), history=4).orderBy("seq").collect()
    assert out[-1].t2 is None and out[-1].event == 0


def test_warmup_labels(spark):
    rng = np.random.default_rng(7)
    df = series(spark, rng.normal(size=(361, 3)).tolist(), cols=("a", "b", "c"))
    out = flag_events(rolling_t2(df, ["a", "b", "c"]), warmup_label=-1).collect()
    labels = sorted(r.event for r in out)
    assert labels.count(-1) == 360 and len(labels) == 361


def test_chunked_scores_equal_whole_series(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=(900, 9)) @ rng.normal(size=(9, 9))
    cols = tuple(f"c{i}" for i in range(9))
    df = series(spark, vals.tolist(), cols=cols)
    small = {r.reading_id: r.t2 for r in rolling_t2(df, cols, history=50, chunk_rows=64).collect()}
    whole = {r.reading_id: r.t2 for r in rolling_t2(df, cols, history=50, chunk_rows=4096).collect()}
    assert small.keys() == whole.keys()
    assert all((small[k] is None and whole[k] is None) or small[k] == pytest.approx(whole[k], rel=1e-12) for k in small)
    # an explicit per-row check with NumPy's covariance and eigensolver
    ref = window_t2(vals, np.arange(50, 900), 50)
    got = np.array([whole[i] for i in range(50, 900)], dtype=float)
    np.testing.assert_allclose(got, ref, rtol=1e-10)


def test_windows_never_cross_units(spark):
    rng = np.random.default_rng(5)
    a = series(spark, rng.normal(size=(30, 3)).tolist(), unit=1, cols=("a", "b", "c"))
    b = series(spark, (rng.normal(size=(30, 3)) * 100).tolist(), unit=2, cols=("a", "b", "c"))
    alone = {r.reading_id: r.t2 for r in rolling_t2(a, ["a", "b", "c"], history=10).collect()}
    mixed = {r.reading_id: r.t2 for r in rolling_t2(a.unionByName(b), ["a", "b", "c"], history=10).where("unit_id = 1").collect()}
    assert alone == pytest.approx(mixed)


def test_outlier_limit():
    assert round(hotelling_limit(360, 0.05), 4) == OUTLIER_LIMIT
    assert round(hotelling_limit(360, 0.01), 4) == 9.3819


def single_distances(cov, y, k):
    """(v . y)² / l over the k largest eigenpairs, matrix by matrix."""
    out = []
    for c, x in zip(np.moveaxis(cov, 2, 0), y.T):
        evals, evecs = np.linalg.eigh(c)
        out.append(sum((evecs[:, -j] @ x) ** 2 / evals[-j] for j in range(1, k + 1)))
    return np.array(out)


@pytest.mark.parametrize("d, k", [(9, 2), (9, 1), (9, 3), (3, 2), (2, 2), (4, 2)])
def test_leading_distances_equal_those_of_single_matrices(d, k):
    rng = np.random.default_rng(d * 10 + k)
    rows = rng.normal(size=(3000, 40, d)) * 10.0 ** rng.uniform(-3, 3, size=(3000, 1, d))
    # Some matrices have a channel without variance, two equal variances, or no covariance at all.
    rows[:50, :, 0] = 0.0
    cov = np.einsum("nri,nrj->ijn", rows, rows) / 39
    cov[:, :, 50:60] = np.diag(np.arange(d, 0, -1.0))[:, :, None]
    cov[:, :, 60:70] = np.diag([5.0, 5.0, *[1.0] * (d - 2)])[:, :, None]
    y = np.sqrt(np.einsum("iin->in", cov)) * rng.normal(size=(d, 3000))
    evals = np.linalg.eigvalsh(np.moveaxis(cov, 2, 0))
    clear = (evals[:, -k] > 1e-6 * evals[:, -1]) & ((d == k) | (evals[:, -k - 1 if d > k else 0] < 0.99 * evals[:, -k]))
    clear[60:70] &= k != 1
    assert clear.mean() > 0.5
    np.testing.assert_allclose(leading_distance(cov.copy(), y, k, 1e-12)[clear], single_distances(cov, y, k)[clear], rtol=1e-7, atol=1e-9)


def test_leading_distance_needs_k_directions():
    cov = np.zeros((4, 4, 3))
    cov[0, 0, 1] = 2.0
    cov[0, 0, 2], cov[1, 1, 2] = 2.0, 1.0
    got = leading_distance(cov, np.ones((4, 3)), 2, 1e-12)
    np.testing.assert_allclose(got, [np.nan, np.nan, 1.5])


def test_scores_cost_less_than_an_eigenproblem_each():
    import time

    x = np.random.default_rng(2).normal(size=(8552, 9)) * np.arange(9, 0, -1)
    cov = np.cov(x.T)

    def seconds(work):
        times = []
        for _ in range(5):
            begin = time.perf_counter()
            work()
            times.append(time.perf_counter() - begin)
        return min(times)

    each = np.broadcast_to(cov, (8192, 9, 9)).copy()
    assert seconds(lambda: window_t2(x, np.arange(360, 8552), 360)) < seconds(lambda: np.linalg.eigh(each))


def test_a_score_costs_the_same_for_a_longer_history():
    import time

    x = np.random.default_rng(1).normal(size=(9000, 9))

    def seconds(history):
        times = []
        for _ in range(3):
            begin = time.perf_counter()
            window_t2(x, np.arange(6000, 9000), history)
            times.append(time.perf_counter() - begin)
        return min(times)

    assert seconds(3000) < 5 * seconds(300)
