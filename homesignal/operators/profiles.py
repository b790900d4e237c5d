"""Column profiles: missing values, correlations, joint histograms, quantiles.

Profiles of single columns are one wide aggregate (map-side combined) whose small
result is then unpivoted with ``stack``.  Profiles of pairs have too many columns for
that: each row yields its pairs, which are combined before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesignal.functions.values import missing


def _stack(df: DataFrame, keep: Sequence[str], rows: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Unpivot: one output row per entry of ``rows`` (SQL expressions), named ``names``."""
    body = ", ".join(", ".join(r) for r in rows)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(rows)}, {body}) as ({', '.join(names)})")


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is missing (null, or NaN for floating-point columns)."""
    types = dict(df.dtypes)
    wide = df.agg(*[F.count_if(missing(c, types[c] in ("double", "float"))).alias(f"m{i}") for i, c in enumerate(columns)])
    return _stack(wide, [], [[f"'{c}'", f"m{i}"] for i, c in enumerate(columns)], ["column_name", "n_missing"])


def pairwise_correlation(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), complete_pairs: bool = True) -> DataFrame:
    """Pearson r of every pair x before y, per key: (x, y, n, r).

    With ``complete_pairs`` each pair uses the rows where both are non-null.
    r is null when fewer than two rows remain or either side is constant.

    Each pair of a row's values is aggregated under its number.  One aggregate as wide
    as all pairs would have more columns than Spark generates code for.
    """
    pairs = list(combinations(columns, 2))
    if not by:  # all rows together have a result even if there are none
        df = df.select(*columns).union(df.sparkSession.range(1).select(*[F.lit(None)] * len(columns)))
    values = [[str(i), f"double(`{a}`)", f"double(`{b}`)"] for i, (a, b) in enumerate(pairs, 1)]
    a, b = F.col("_a"), F.col("_b")
    both = a.isNotNull() & b.isNotNull()
    if complete_pairs:
        a, b = F.when(both, a), F.when(both, b)
    moments = (
        _stack(df, by, values, ["_pair", "_a", "_b"])
        .groupBy(*by, "_pair")
        .agg(F.count_if(both).alias("n"), F.covar_samp(a, b).alias("_c"), F.stddev_samp(a).alias("_sa"), F.stddev_samp(b).alias("_sb"))
    )
    pair = F.element_at(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in pairs]), F.col("_pair"))
    r = F.expr("CASE WHEN n >= 2 AND _sa > 0 AND _sb > 0 THEN _c / (_sa * _sb) END")
    return moments.select(*by, pair["x"].alias("x"), pair["y"].alias("y"), "n", r.alias("r"))


def binned_pair_histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts per (x, y, bin_x, bin_y) for every pair x <= y, on equal-width bins.

    Bounds come from one global min/max aggregate (2 values per column).  Each
    row then yields one integer cell code per pair, and a grouped count with
    map-side combining reduces them; the shuffle carries at most one row per
    occupied cell and partition.
    """
    bounds = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).collect()[0]
    binned = []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        if lo is None:
            binned.append(F.lit(None).cast("int"))
        elif hi == lo:
            binned.append(F.when(F.col(c).isNotNull(), F.lit(1)))
        else:
            b = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))).cast("int") + 1
            binned.append(F.when(b > bins, F.lit(bins)).otherwise(b))
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    base = (bins + 1) ** 2
    codes = F.array_compact(
        F.array(*[F.lit(p * base) + binned[i] * (bins + 1) + binned[j] for p, (i, j) in enumerate(pairs)])
    )
    counted = df.select(F.explode(codes).alias("code")).groupBy("code").count()
    names = F.array(*[F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y")) for i, j in pairs])
    pair = F.element_at(names, (F.floor(F.col("code") / base) + 1).cast("int"))
    cell = F.pmod(F.col("code"), F.lit(base))
    return counted.select(
        pair["x"].alias("x"),
        pair["y"].alias("y"),
        F.floor(cell / (bins + 1)).cast("int").alias("bin_x"),
        F.pmod(cell, F.lit(bins + 1)).cast("int").alias("bin_y"),
        F.col("count").alias("n"),
    )


def value_pair_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts per (x, y, value_x, value_y) for every pair x <= y of small integer columns."""
    pairs = list(combinations_with_replacement(columns, 2))
    cells = F.explode(
        F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("value_x"), F.col(b).alias("value_y")) for a, b in pairs])
    )
    return df.select(cells.alias("c")).select("c.*").groupBy("x", "y", "value_x", "value_y").agg(F.count(F.lit(1)).alias("n"))


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
    label: str = "channel",
) -> DataFrame:
    """Approximate quantiles per key and column (rank error at most n/accuracy), with exact n."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.percentile_approx(c, list(probabilities), accuracy).alias(f"q{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = [[f"'{c}'", f"n{i}", *[f"q{i}[{k}]" for k in range(len(probabilities))]] for i, c in enumerate(columns)]
    return _stack(wide, by, rows, [label, "n", *names])
