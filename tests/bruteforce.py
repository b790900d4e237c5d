"""Plain pandas/NumPy restatement of the event pipeline, row by row, for checks.

Slow on purpose: every window is formed explicitly, so it shares no code or
strategy with the Spark jobs it checks.
"""

import duckdb
import numpy as np
import pandas as pd

CH = ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "temp_c", "humidity_pct"]


def readings(root: str) -> pd.DataFrame:
    g = duckdb.sql(f"SELECT * FROM read_parquet('{root}/gas_readings.parquet')").df()
    g = g.sort_values(["reading_id", "received_at"]).groupby("reading_id").tail(1).copy()
    g["ts"] = pd.to_datetime(g["ts"], utc=True)
    return g


def medians(x: np.ndarray, before: int = 6, after: int = 5) -> np.ndarray:
    out = np.empty_like(x)
    for i in range(len(x)):
        w = x[max(0, i - before) : i + after + 1]
        with np.errstate(all="ignore"):
            out[i] = np.nanmedian(w, axis=0) if len(w) else np.nan
    return out


def smooth(df: pd.DataFrame, keys) -> pd.DataFrame:
    parts = []
    for _, d in df.sort_values(["unit_id", "ts", "reading_id"]).groupby(keys, sort=False):
        d = d.copy()
        import warnings

        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            d[CH] = medians(d[CH].to_numpy(float))
        parts.append(d)
    return pd.concat(parts)


def t2_series(x: np.ndarray, history: int = 360):
    t2 = np.full(len(x), np.nan)
    for i in range(history, len(x)):
        h = x[i - history : i]
        m = h.mean(axis=0)
        lam, vec = np.linalg.eigh(np.cov(h.T))
        if lam[-2] <= 1e-12 * lam[-1]:
            continue
        d = x[i] - m
        t2[i] = (vec[:, -1] @ d) ** 2 / lam[-1] + (vec[:, -2] @ d) ** 2 / lam[-2]
    return t2


def baseline_axis(g: pd.DataFrame) -> np.ndarray:
    b = g[(g.ts >= pd.Timestamp("2026-02-09", tz="UTC")) & (g.ts <= pd.Timestamp("2026-02-17", tz="UTC"))].copy()
    b["day"] = b.ts.dt.date
    b = smooth(b, ["unit_id", "day"]).dropna(subset=CH)
    corr = np.corrcoef(b[CH].to_numpy(float).T)
    lam, vec = np.linalg.eigh(corr)
    v = vec[:, -1]
    return v if v[np.argmax(np.abs(v))] > 0 else -v


def detect_events(root: str) -> pd.DataFrame:
    g = readings(root)
    for c in CH:
        g[c] = g[c].astype(float)
    v = baseline_axis(g)
    m = g[g.ts < pd.Timestamp("2026-02-08", tz="UTC")]
    s = smooth(m, ["unit_id"]).dropna(subset=CH)
    x = s[CH].to_numpy(float)
    mu, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(sd > 0, (x - mu) / np.where(sd > 0, sd, 1), 0.0)
    z2 = z - np.outer(z @ v, v)
    xc = z2 * sd + mu
    mu2, sd2 = xc.mean(axis=0), xc.std(axis=0, ddof=1)
    u = np.where(sd2 > 0, (xc - mu2) / np.where(sd2 > 0, sd2, 1), 0.0)
    s = s[["unit_id", "reading_id", "ts"]].copy()
    s[[f"u{i}" for i in range(len(CH))]] = u
    out = []
    for _, d in s.groupby("unit_id", sort=False):
        d = d.copy()
        d["t2"] = t2_series(d[[f"u{i}" for i in range(len(CH))]].to_numpy())
        out.append(d)
    res = pd.concat(out)[["unit_id", "reading_id", "ts", "t2"]]
    res["event"] = (res.t2 < 1).astype(int)
    return res
