"""Event recognition on gas readings.

The main job turns raw readings into a date x hour map of detected activity:

1. keep the latest delivery of each reading, NaN as null;
2. smooth every channel with a 12-row moving median per unit;
3. learn the environmental drift direction from the empty-home baseline
   (first principal component of the baseline correlation matrix);
4. remove that direction from standardized monitored readings;
5. standardize the corrected readings and score each one against its unit's
   previous 360 readings with a two-component Hotelling T²;
6. label events and count them per UTC date and hour.

Which delivery of a reading counts is decided once, for the baseline and the monitored
period; smoothed rows are written once, with the moments of each block of them.  Pooled moments are the only data that reach the driver.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesignal.functions.calendar import instant, to_utc_datetime, utc_date
from homesignal.functions.values import any_null
from homesignal.operators.activity import activity_map, hourly_events as hourly_event_counts
from homesignal.operators.components import NoiseModel, captured_variance_by, component_scores, fit_noise_model, removal_matrix
from homesignal.operators.deliveries import channels_nan_as_null, clean_readings, latest_of_undecided, undecided_keys
from homesignal.operators.hotelling import HISTORY_ROWS, flag_events, rolling_t2
from homesignal.operators.ordering import day_blocks
from homesignal.operators.scaling import Moments, affine, noted_moments, pooled_moments, scaler_frame, standardize
from homesignal.operators.smoothing import MEDIAN_AFTER, MEDIAN_BEFORE, complete_medians, daily_rolling_median, rolling_median
from homesignal.plans.settings import CAMPAIGN, Periods
from homesignal.plans.workspace import materialize, scratch_path, write_measurements
from homesignal.sources import tables
from homesignal.sources.models import load_model, save_model, save_table, try_read
from homesignal.sources.schemas import GAS_CHANNELS

CH = GAS_CHANNELS
KEYS = ["unit_id", "reading_id", "ts"]
#: Days of single homes whose table, about 50 bytes a row, is sent to every executor.
BROADCAST_DAYS = 2_000_000
#: Repeatedly delivered readings whose ids, about 50 bytes each, are sent to every executor.
BROADCAST_READINGS = 5_000_000


# ---------------------------------------------------------------- smoothing


def readings(spark: SparkSession, root: str | DataFrame, start: str | None = None, end: str | None = None, closed: str = "left") -> DataFrame:
    """Latest delivery of every reading (keys and channels) with NaN as null.

    With ``start`` and ``end`` only readings from the one up to the other, which
    ``closed="both"`` includes.  A folder that holds ``clean_gas_readings``, the table
    that ``ingest_gas_readings`` writes by day, gives these from the days asked for;
    otherwise all deliveries are gone through, as a later one may move a reading in time.
    ``root`` may also be the readings themselves, as ``shared_readings`` gives them.
    """
    inside = F.lit(True)
    if start is not None:
        inside &= F.col("ts") >= instant(start)
    if end is not None:
        inside &= F.col("ts") <= instant(end) if closed == "both" else F.col("ts") < instant(end)
    if isinstance(root, DataFrame):
        return root.where(inside)
    clean = tables.clean_gas_readings(spark, root)
    if clean is None:
        return clean_readings(tables.gas_readings(spark, root), columns=[*KEYS, *CH]).where(inside)
    for limit, until in ((start, False), (end, True)):
        if limit is not None:
            day = F.lit(to_utc_datetime(limit).date())
            inside &= F.col("day") <= day if until else F.col("day") >= day
    return channels_nan_as_null(clean.where(inside).select(*KEYS, *CH))


def shared_readings(spark: SparkSession, root: str) -> str | DataFrame:
    """What to give ``readings`` as ``root`` in jobs that read them in several steps.

    That is ``root`` itself where it holds ``clean_gas_readings``.  Otherwise all deliveries
    are gone through once.  Few readings are delivered repeatedly: only their latest
    deliveries are written to the scratch folder, and all others are read where they
    are.  Where many are, all deliveries are shuffled by reading and the result is written.
    """
    if tables.clean_gas_readings(spark, root) is not None:
        return root
    gas = tables.gas_readings(spark, root).select(*KEYS, *CH, "received_at")
    undecided = materialize(undecided_keys(gas), "repeated-readings")
    if undecided.count() > BROADCAST_READINGS:
        return materialize(readings(spark, root), "readings", write_measurements)
    current = latest_of_undecided(gas, undecided, store=lambda decided: materialize(decided, "decided-readings"))
    return channels_nan_as_null(current).select(*KEYS, *CH)


def rolling_median_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with each channel replaced by its 12-row moving median within the unit."""
    return rolling_median(readings(spark, root).select(*KEYS, *CH), CH).select(*KEYS, *CH)


def baseline_daily_median(spark: SparkSession, root: str, periods: Periods = CAMPAIGN) -> DataFrame:
    """Baseline readings smoothed with the moving median restarted each UTC day."""
    base = readings(spark, root, periods.baseline_start, periods.baseline_end, closed="both")
    return daily_rolling_median(base.select(*KEYS, *CH), CH)


def _complete(df: DataFrame) -> DataFrame:
    return df.where(~any_null(CH))


def fit_baseline_scaler(spark: SparkSession, root: str, periods: Periods = CAMPAIGN, scaler_path: str | None = None) -> DataFrame:
    """Per-channel mean, sample deviation and row count of the smoothed baseline, pooled over units."""
    scaler = scaler_frame(_complete(baseline_daily_median(spark, root, periods)), CH)
    if scaler_path is not None:
        save_table(scaler, scaler_path)
    return scaler


def _scaler_dicts(scaler: DataFrame) -> tuple[dict, dict]:
    rows = scaler.collect()
    return {r["channel"]: r["mean"] for r in rows}, {r["channel"]: r["stddev"] for r in rows}


def standardize_readings(spark: SparkSession, root: str, periods: Periods = CAMPAIGN, scaler_path: str | None = None) -> DataFrame:
    """All readings standardized with the frozen baseline scaler (saved one if given)."""
    scaler = try_read(spark, scaler_path) if scaler_path else None
    if scaler is None:
        scaler = fit_baseline_scaler(spark, root, periods)
    mean, std = _scaler_dicts(scaler)
    return standardize(readings(spark, root).select(*KEYS, *CH), mean, std)


# ---------------------------------------------------------------- noise model


def fit_baseline_model(spark: SparkSession, root: str, periods: Periods = CAMPAIGN) -> NoiseModel:
    return fit_noise_model(_complete(baseline_daily_median(spark, root, periods)), CH)


def noise_model(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN, save: bool = True) -> NoiseModel:
    """Load the saved model at ``model_path``; train (and save there) when none exists."""
    if model_path is not None:
        model = load_model(spark, model_path, CH)
        if model is not None:
            return model
    model = fit_baseline_model(spark, root, periods)
    if model_path is not None and save:
        save_model(spark, model, model_path)
    return model


def train_noise_model(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Learn the drift model from the baseline; save it when a path is given (never overwriting)."""
    model = fit_baseline_model(spark, root, periods)
    if model_path is not None:
        save_model(spark, model, model_path)
    return model.to_frame(spark)


def noise_model_fit_per_unit(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """How much of each home's own empty-home drift the shared model's first axis captures.

    ``own_share`` is the most any single direction could capture in that home;
    a ``shared_share`` far below it means that the home needs a model of its own.
    """
    base = materialize(_complete(baseline_daily_median(spark, root, periods)), "baseline")
    model = load_model(spark, model_path, CH) if model_path is not None else None
    return captured_variance_by(base, model or fit_noise_model(base, CH), "unit_id")


# ---------------------------------------------------------------- correction


class Smoothed:
    """Smoothed complete monitored rows (written once) and their pooled moments."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def moments(self) -> Moments:
        return noted_moments(self.rows, CH)


def smoothed_monitored(spark: SparkSession, root: str, periods: Periods = CAMPAIGN) -> Smoothed:
    """Monitored readings smoothed per unit; rows with a null smoothed channel dropped.

    The result is written to the shared scratch folder together with the moments of
    its blocks, so pooling these and scoring the rows don't repeat the smoothing.
    """
    return Smoothed(smoothed_rows(readings(spark, root, end=periods.monitored_end)))


def smoothed_rows(monitored: DataFrame) -> DataFrame:
    """Clean readings smoothed per unit, written once, with their ``block`` and ``place`` in it and each block's moments."""
    days = materialize(day_blocks(monitored, ["unit_id"], before=MEDIAN_BEFORE, after=MEDIAN_AFTER), "days")
    size = days.agg(F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows")).first()
    if size["days"] <= BROADCAST_DAYS:
        days = F.broadcast(days)
    return materialize(complete_medians(monitored.select(*KEYS, *CH), days, CH, size["rows"], moments=True), "smoothed", write_measurements)


def _inverse(sd: np.ndarray) -> np.ndarray:
    return np.divide(1.0, sd, out=np.zeros_like(sd), where=sd > 0)


def correction_map(moments: Moments, model: NoiseModel, drop=(1,)) -> tuple[np.ndarray, np.ndarray]:
    """Affine map x -> x' = mu + D P D⁻¹ (x - mu): drift removed, back in sensor units."""
    mu, sd = moments.mean, moments.std
    a = np.diag(sd) @ removal_matrix(model, drop) @ np.diag(_inverse(sd))
    return a, mu - a @ mu


def corrected_scaling_map(moments: Moments, model: NoiseModel, drop=(1,)) -> tuple[np.ndarray, np.ndarray]:
    """Affine map from smoothed x to the standardized corrected reading.

    Corrected readings x' are linear in x, so their pooled mean is mu and
    their variances are sd_j² (P R P)_jj with R the correlation matrix; the
    second standardization needs no further pass over the data.
    """
    a, b = correction_map(moments, model, drop)
    p = removal_matrix(model, drop)
    var = moments.std**2 * np.diag(p @ moments.correlation() @ p.T)
    inv = _inverse(np.sqrt(np.clip(var, 0.0, None)))
    scale = np.diag(inv)
    return scale @ a, scale @ (b - moments.mean)


def correct_environment(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Smoothed monitored readings with the baseline's main drift direction removed, in sensor units."""
    root = shared_readings(spark, root)
    sm = smoothed_monitored(spark, root, periods)
    model = noise_model(spark, root, model_path, periods)
    a, b = correction_map(sm.moments, model)
    return affine(sm.rows, CH, a, b, CH).select(*KEYS, *CH)


def project_components(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Standardized smoothed monitored readings in the baseline model's component space (pc1..pc9)."""
    root = shared_readings(spark, root)
    sm = smoothed_monitored(spark, root, periods)
    model = noise_model(spark, root, model_path, periods)
    z = standardize(sm.rows, dict(zip(CH, sm.moments.mean)), dict(zip(CH, sm.moments.std)))
    return component_scores(z, model).select(*KEYS, *[f"pc{j}" for j in range(1, len(CH) + 1)])


def drift_component_hourly(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Hourly mean, min and max of the first component per unit: the drift over time."""
    from homesignal.functions.calendar import utc_hour

    pcs = project_components(spark, root, model_path, periods)
    return pcs.groupBy("unit_id", utc_date("ts").alias("date"), utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("pc1").alias("mean_pc1"), F.min("pc1").alias("min_pc1"), F.max("pc1").alias("max_pc1")
    )


# ---------------------------------------------------------------- scoring


def scored_events(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    periods: Periods = CAMPAIGN,
    rule: str = "inlier",
    limit: float | None = None,
    chunk_rows: int = 4096,
) -> DataFrame:
    """Rows of the corrected monitored series with t2, history_rows and event (warm-up 0)."""
    root = shared_readings(spark, root)
    sm = smoothed_monitored(spark, root, periods)
    model = noise_model(spark, root, model_path, periods)
    scored = rolling_t2(sm.rows, CH, chunk_rows=chunk_rows, scaling=corrected_scaling_map(sm.moments, model), rows=sm.moments.n)
    return flag_events(scored, rule=rule, limit=limit, warmup_label=0)


def detect_events(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Every corrected monitored reading with its T² and event label (1 when T² < 1)."""
    return scored_events(spark, root, model_path, periods).select(*KEYS, "t2", "event")


def hourly_events(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Readings and detected events per unit, UTC date and hour."""
    return hourly_event_counts(detect_events(spark, root, model_path, periods))


def _report_rows(df: DataFrame, periods: Periods) -> DataFrame:
    import datetime as dt

    last = dt.date.fromisoformat(periods.report_last) + dt.timedelta(days=1)
    return df.where((F.col("ts") >= instant(periods.report_first)) & (F.col("ts") < instant(last.isoformat())))


def _write_map(df: DataFrame, path: str | None, partition_by=None) -> None:
    if path is None:
        return
    writer = df.orderBy(*(partition_by or []), "date").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def recognize_activity(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    periods: Periods = CAMPAIGN,
    rule: str = "inlier",
    limit: float | None = None,
    per_unit: bool = False,
    output_path: str | None = None,
) -> DataFrame:
    """The main job: raw readings to a date x hour map of detected events.

    ``per_unit`` keeps one map per unit instead of pooling homes; ``rule``
    selects the inlier (T² < 1) or the Hotelling outlier rule.
    """
    scored = scored_events(spark, root, model_path, periods, rule, limit)
    by = ["unit_id"] if per_unit else []
    result = activity_map(_report_rows(scored, periods), by)
    _write_map(result, output_path, by)
    return result


def recognize_activity_per_unit(spark: SparkSession, root: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    return recognize_activity(spark, root, model_path, per_unit=True, output_path=output_path)


def recognize_activity_outlier_rule(spark: SparkSession, root: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    return recognize_activity(spark, root, model_path, rule="outlier", output_path=output_path)


def quick_activity_map(spark: SparkSession, root: str, periods: Periods = CAMPAIGN) -> DataFrame:
    """Minimum slice without a noise model: smooth, score unscaled, count events per date and hour."""
    smoothed = smoothed_monitored(spark, shared_readings(spark, root), periods).rows
    labelled = flag_events(rolling_t2(smoothed, CH, rows=smoothed.count()))
    return activity_map(_report_rows(labelled, periods))


def rolling_t2_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw complete readings scored against the previous 360 complete readings of their unit."""
    complete = _complete(readings(spark, root).select(*KEYS, *CH))
    return rolling_t2(complete, CH).select(*KEYS, "history_rows", "t2")


# ---------------------------------------------------------------- labelled export


def label_series(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    periods: Periods = CAMPAIGN,
    csv_path: str | None = None,
) -> DataFrame:
    """Corrected series labelled unscaled (-1 warm-up, 1 when T² < 1, else 0), sliced after scoring.

    With ``csv_path`` the rows are written as headed CSV ordered by unit and
    time, and the written file is what is returned.
    """
    root = shared_readings(spark, root)
    sm = smoothed_monitored(spark, root, periods)
    model = noise_model(spark, root, model_path, periods)
    a, b = correction_map(sm.moments, model)
    scored = rolling_t2(sm.rows, CH, carry=[*KEYS, *CH], scaling=(a, b), rows=sm.moments.n)
    labelled = flag_events(scored, warmup_label=-1, history=HISTORY_ROWS).where(
        (F.col("ts") >= instant(periods.label_start)) & (F.col("ts") <= instant(periods.label_end))
    )
    out = affine(labelled, CH, a, b, CH).select(*KEYS, *CH, "event")
    if csv_path is None:
        return out
    from homesignal.sources.sinks import write_csv_ordered, read_labelled_csv

    write_csv_ordered(out, csv_path, ["unit_id", "ts", "reading_id"])
    return read_labelled_csv(spark, csv_path)


def event_report(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    periods: Periods = CAMPAIGN,
    csv_path: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Date x hour map of events from labelled rows (labels -1 and 0 never count)."""
    labelled = label_series(spark, root, model_path, periods, csv_path)
    result = activity_map(_report_rows(labelled, periods))
    _write_map(result, output_path)
    return result


def detect_events_frozen_scaler(
    spark: SparkSession,
    root: str,
    model_path: str | None = None,
    scaler_path: str | None = None,
    periods: Periods = CAMPAIGN,
) -> DataFrame:
    """Events scored with the frozen baseline scaler: a label depends only on its unit's past.

    z = (x - mean_b) / sd_b from the baseline scaler, z' = z - (z.v)v with the
    model's first axis, and z' is scored directly.  Saved scaler and model are
    loaded when paths are given (and trained there when absent).
    """
    root = shared_readings(spark, root)
    mean, std, model = frozen_models(spark, root, model_path, scaler_path, periods)
    monitored = readings(spark, root, end=periods.monitored_end)
    return frozen_scores(monitored, mean, std, model).select(*KEYS, "t2", "event")


def frozen_scaler(spark: SparkSession, root: str, scaler_path: str | None = None, periods: Periods = CAMPAIGN) -> tuple[dict, dict]:
    """Baseline scaler as (mean, std) dicts: loaded from ``scaler_path``, else fitted (and saved there)."""
    scaler = try_read(spark, scaler_path) if scaler_path else None
    if scaler is None:
        scaler = fit_baseline_scaler(spark, root, periods, scaler_path)
    return _scaler_dicts(scaler)


def frozen_models(
    spark: SparkSession, root: str, model_path: str | None = None, scaler_path: str | None = None, periods: Periods = CAMPAIGN
) -> tuple[dict, dict, NoiseModel]:
    """Baseline scaler (mean, std) and drift model; without paths both come from one pass over the baseline."""
    if model_path is None and scaler_path is None:
        base = pooled_moments(_complete(baseline_daily_median(spark, root, periods)), CH)
        return dict(zip(CH, base.mean.tolist())), dict(zip(CH, base.std.tolist())), NoiseModel.from_correlation(CH, base.correlation())
    return *frozen_scaler(spark, root, scaler_path, periods), noise_model(spark, root, model_path, periods)


def frozen_map(model: NoiseModel, mean: dict, std: dict) -> tuple[np.ndarray, np.ndarray]:
    """Affine map from smoothed channels to standardized ones without drift, for a fixed scaler."""
    mu = np.array([mean[c] for c in CH], dtype=float)
    sd = np.array([std[c] if std[c] is not None else 0.0 for c in CH], dtype=float)
    a = removal_matrix(model) @ np.diag(_inverse(sd))
    return a, -a @ mu


def frozen_scores(monitored: DataFrame, mean: dict, std: dict, model: NoiseModel, rule: str = "inlier") -> DataFrame:
    """Smooth, standardize with a fixed scaler, remove drift and score clean monitored readings.

    Nothing here is pooled over the data, so a reading's score depends only
    on its own unit's readings.
    """
    smoothed = smoothed_rows(monitored)
    return flag_events(rolling_t2(smoothed, CH, scaling=frozen_map(model, mean, std), rows=smoothed.count()), rule=rule)


def event_hour_profile(spark: SparkSession, root: str, model_path: str | None = None, periods: Periods = CAMPAIGN) -> DataFrame:
    """Typical day per unit: events per hour of day divided by the unit's observed days."""
    hourly = materialize(hourly_events(spark, root, model_path, periods), "hourly-events")
    days = hourly.groupBy("unit_id").agg(F.count_distinct("date").alias("days"))
    counts = hourly.groupBy("unit_id", "hour").agg(F.sum("n_events").alias("events"))
    grid = days.select("unit_id", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["unit_id", "hour"], "left").select(
        "unit_id",
        "hour",
        "days",
        F.coalesce("events", F.lit(0)).alias("events"),
        (F.coalesce("events", F.lit(0)) / F.col("days")).alias("mean_events"),
    )


def routine_deviation_events(spark: SparkSession, root: str, model_path: str | None = None, days: int = 14, limit: float = 3.0) -> DataFrame:
    """Hours whose event count departs from the same hour on the unit's previous 14 observed days."""
    from homesignal.operators.activity import routine_deviation

    return routine_deviation(hourly_events(spark, root, model_path), "n_events", days=days, limit=limit)


def per_unit_noise_model(
    spark: SparkSession, root: str, min_rows: int = 10, output_path: str | None = None
) -> DataFrame:
    """One drift model per unit, learned from its own declared empty periods.

    Empty time is the union of a unit's absence periods [starts_at, ends_at)
    with a known end after the start.  Periods are expanded to the UTC days
    they touch, so readings join them on (unit, day) -- a bounded key even
    for a unit holding a large share of the data.
    """
    from homesignal.operators.components import fit_noise_models_by

    absences = tables.unit_absences(spark, root).where(
        F.col("ends_at").isNotNull() & (F.col("ends_at") > F.col("starts_at"))
    )
    periods = absences.select(
        "unit_id", "starts_at", "ends_at", F.explode(F.sequence(utc_date("starts_at"), utc_date("ends_at"))).alias("_day")
    )
    r = readings(spark, root).select(*KEYS, *CH).withColumn("_day", utc_date("ts"))
    inside = r.alias("r").join(
        periods.alias("p"),
        (F.col("r.unit_id") == F.col("p.unit_id"))
        & (F.col("r._day") == F.col("p._day"))
        & (F.col("r.ts") >= F.col("p.starts_at"))
        & (F.col("r.ts") < F.col("p.ends_at")),
        "left_semi",
    ).drop("_day")
    base = _complete(daily_rolling_median(inside, CH))
    models = fit_noise_models_by(base, CH, "unit_id", min_rows)
    if output_path is not None:
        models.write.mode("errorifexists").partitionBy("unit_id").parquet(output_path)
    return models


__all__ = [
    "baseline_daily_median",
    "correct_environment",
    "detect_events",
    "event_report",
    "fit_baseline_scaler",
    "hourly_events",
    "label_series",
    "project_components",
    "quick_activity_map",
    "recognize_activity",
    "rolling_median_readings",
    "rolling_t2_scores",
    "standardize_readings",
    "train_noise_model",
]
