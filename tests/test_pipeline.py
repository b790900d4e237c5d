"""The event pipeline against a plain row-by-row restatement, and model invariants."""

import os

import numpy as np
import pytest

from homesignal.operators.components import NoiseModel, removal_matrix, signed_eigen
from homesignal.plans import events
from homesignal.sources.models import load_model
from tests import bruteforce


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_detect_events_matches_row_by_row(spark, small):
    want = bruteforce.detect_events(small).set_index("reading_id")
    got = events.detect_events(spark, small).toPandas().set_index("reading_id")
    assert sorted(want.index) == sorted(got.index)
    j = want.join(got, rsuffix="_s")
    assert (j.t2.isna() == j.t2_s.isna()).all()
    both = j.t2.notna()
    np.testing.assert_allclose(j.t2_s[both], j.t2[both], rtol=1e-8)
    close = (j.t2 - 1).abs() < 1e-9
    assert (j.event[~close] == j.event_s[~close]).all()


def test_activity_map_cells_add_up(spark, small):
    scored = events.detect_events(spark, small).toPandas()
    m = events.recognize_activity(spark, small).toPandas()
    in_period = scored[(scored.ts >= "2026-01-12") & (scored.ts < "2026-02-08")]
    assert m[[f"h{h:02d}" for h in range(24)]].to_numpy().sum() == in_period.event.sum()
    per_unit = events.recognize_activity_per_unit(spark, small).toPandas()
    assert per_unit[[f"h{h:02d}" for h in range(24)]].to_numpy().sum() == in_period.event.sum()


def test_model_round_trip_and_no_overwrite(spark, small, scratch):
    path = os.path.join(scratch, "model")
    trained = events.train_noise_model(spark, small, model_path=path).toPandas()
    loaded = load_model(spark, path)
    np.testing.assert_allclose(loaded.axis(1), trained[trained.component == 1].loading.to_numpy())
    with pytest.raises(Exception):
        events.train_noise_model(spark, small, model_path=path)


def test_model_signs_and_full_reconstruction():
    rng = np.random.default_rng(11)
    corr = np.corrcoef(rng.normal(size=(200, 9)).T)
    model = NoiseModel.from_correlation([f"c{i}" for i in range(9)], corr)
    v = model.loadings
    assert np.allclose(v.T @ v, np.eye(9))
    assert all(v[np.argmax(np.abs(v[:, j])), j] > 0 for j in range(9))
    assert np.allclose(removal_matrix(model, drop=()), np.eye(9))
    z = rng.normal(size=9)
    assert np.allclose((z @ v) @ v.T, z)


def test_drift_removal_hand_case():
    v = np.array([1.0, 1.0, 0.0]) / np.sqrt(2)
    model = NoiseModel(("a", "b", "c"), np.array([2.0, 1.0, 0.5]), np.column_stack([v, [0, 0, 1], [1 / np.sqrt(2), -1 / np.sqrt(2), 0]]))
    assert np.allclose(removal_matrix(model) @ np.array([3.0, 1.0, 5.0]), [1.0, -1.0, 5.0])


def test_signed_eigen_orders_descending():
    evals, _ = signed_eigen(np.diag([1.0, 3.0, 2.0]))
    assert list(evals) == [3.0, 2.0, 1.0]


def test_keeping_every_component_reconstructs_input(spark):
    from homesignal.operators.components import component_scores, reconstruct

    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3)) * [1.0, 5.0, 0.5] + [10.0, -3.0, 2.0]
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = (x - mean) / std
    model = NoiseModel.from_correlation(["a", "b", "c"], np.corrcoef(x.T))
    df = spark.createDataFrame([tuple(map(float, r)) for r in z], "a double, b double, c double")
    back = reconstruct(component_scores(df, model), model, mean, std).select("a", "b", "c").collect()
    np.testing.assert_allclose(np.array(back, dtype=float), x, atol=1e-9)


def test_label_series_csv_round_trip(spark, small, scratch):
    direct = events.label_series(spark, small)
    reloaded = events.label_series(spark, small, csv_path=os.path.join(scratch, "labelled"))
    key = ["reading_id", "event"]
    assert sorted(tuple(r) for r in direct.select(*key).collect()) == sorted(tuple(r) for r in reloaded.select(*key).collect())
    assert set(r.event for r in direct.select("event").distinct().collect()) <= {-1, 0, 1}
    report = events.event_report(spark, small, csv_path=os.path.join(scratch, "labelled2")).toPandas()
    in_period = direct.where("ts >= '2026-01-12' and ts < '2026-02-08' and event = 1").count()
    assert report[[f"h{h:02d}" for h in range(24)]].to_numpy().sum() == in_period


def test_saved_model_drives_scoring(spark, small, scratch):
    path = os.path.join(scratch, "noise")
    trained = events.recognize_activity(spark, small, model_path=path).toPandas()
    loaded = events.recognize_activity(spark, small, model_path=path).toPandas()
    assert trained.sort_values("date").reset_index(drop=True).equals(loaded.sort_values("date").reset_index(drop=True))


def test_profile_presence_writes_detail_tables(spark, small, scratch):
    from homesignal.plans import presence

    out = os.path.join(scratch, "presence")
    summary = presence.profile_presence(spark, small, output_dir=out)
    assert summary.count() > 0
    for name in ["padded", "daily_presence", "hourly_activity", "presence_correlation", "missing_days"]:
        assert os.path.isdir(os.path.join(out, name))


def test_results_do_not_depend_on_chunking_or_partitions(spark, small):
    from homesignal.operators.hotelling import rolling_t2
    from homesignal.operators.smoothing import rolling_median

    r = events.readings(spark, small).select(*events.KEYS, *events.CH)

    def smoothed(chunk):
        return {row.reading_id: tuple(row[c] for c in events.CH) for row in rolling_median(r, events.CH, chunk_rows=chunk).collect()}

    assert smoothed(64) == smoothed(4096)
    complete = r.dropna(subset=events.CH)
    a = {x.reading_id: x.t2 for x in rolling_t2(complete, events.CH, chunk_rows=400).collect()}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {x.reading_id: x.t2 for x in rolling_t2(complete.repartition(5), events.CH, chunk_rows=4096).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a.keys() == b.keys()
    assert all((a[k] is None) == (b[k] is None) for k in a)
    assert all(a[k] is None or a[k] == pytest.approx(b[k], rel=1e-10) for k in a)


def test_frozen_scaler_and_drift_model_share_one_pass_over_the_baseline(spark, small, monkeypatch):
    mean, std = events.frozen_scaler(spark, small)
    model = events.noise_model(spark, small)
    passes, smooth = [], events.baseline_daily_median
    monkeypatch.setattr(events, "baseline_daily_median", lambda *args: passes.append(1) or smooth(*args))
    shared = events.frozen_models(spark, small)
    events.detect_events_frozen_scaler(spark, small)
    assert len(passes) == 2
    assert shared[0] == pytest.approx(mean, rel=1e-9) and shared[1] == pytest.approx(std, rel=1e-9)
    assert np.allclose(shared[2].eigenvalues, model.eigenvalues, rtol=1e-9, atol=1e-12)
