"""Quantile aggregates: exact (interpolated) and sketch-based."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.sqltext import ident, literal, select_sql


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """One row, column ``q``: Greenwald-Khanna quantile sketch, rank error <= n / accuracy."""
    return df.agg(F.percentile_approx(F.col(col), list(probs), accuracy).alias("q"))


#: Values of one column that may be fetched and sorted to settle a rank.
FEW = 5_000
ACCURACY = 10_000


@dataclass
class _Rank:
    """The value at one place of a sorted column: somewhere between two bounds, themselves excluded."""

    column: str
    place: int  # from 0, among the values between the bounds
    inside: int  # how many values lie there
    low: float | None = None
    high: float | None = None
    value: float | None = None

    @property
    def between(self) -> str:
        """SQL for the column's value if it lies between the bounds, else NULL. NaN comes after all numbers."""
        x, bounds = f"CAST({ident(self.column)} AS DOUBLE)", []
        if self.low is not None:
            bounds.append(f"{x} > {literal(self.low)}")
        if self.high is not None:
            bounds.append(f"{x} < {literal(self.high)}")
        return f"IF({' AND '.join(bounds)}, {x}, NULL)" if bounds else x


def _narrow(df: DataFrame, ranks: list[_Rank]) -> None:
    """Bring the bounds of each rank close together, or find its value at one of them."""
    # the sketch may miss by a rank in ACCURACY, so look a little to both sides
    near = [[min(1.0, max(0.0, (r.place + side * (2 + 2 * r.inside / ACCURACY)) / r.inside)) for side in (-1, 1)] for r in ranks]
    bounds = select_sql(df, [f"percentile_approx({r.between}, array({low!r}D, {high!r}D), {ACCURACY}) AS b{k}"
                             for k, (r, (low, high)) in enumerate(zip(ranks, near, strict=True))]).first()
    counts = select_sql(df, [f"count_if({r.between} {sign} {literal(bounds[k][side])}) AS n{k}_{i}" for k, r in enumerate(ranks)
                             for i, (sign, side) in enumerate((("<", 0), ("=", 0), ("<", 1), ("=", 1)))]).first()
    for k, rank in enumerate(ranks):
        below_low, at_low, below_high, at_high = (counts[f"n{k}_{i}"] for i in range(4))
        low, high = bounds[k]
        if below_low <= rank.place < below_low + at_low:
            rank.value = low
        elif below_high <= rank.place < below_high + at_high:
            rank.value = high
        elif rank.place < below_low:
            rank.high, rank.inside = low, below_low
        elif rank.place >= below_high + at_high:
            rank.low, rank.place, rank.inside = high, rank.place - below_high - at_high, rank.inside - below_high - at_high
        else:
            rank.low, rank.high = low, high
            rank.place, rank.inside = rank.place - below_low - at_low, below_high - below_low - at_low


def exact_column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of numeric columns: linear interpolation at (n - 1) * p of the sorted
    non-null values, None for a column without any.

    No column is sorted or moved. A sketch gives bounds around each wanted rank, and counting the
    values below and at them tells where the rank lies. Each such step leaves a few values in ten
    thousand between the bounds; the last few are fetched. All columns share the same passes.
    """
    if not cols:
        return {}
    size = select_sql(df, [f"count({ident(c)}) AS n{k}" for k, c in enumerate(cols)]).first()
    wanted = {(c, int((size[k] - 1) * float(p)) + step): size[k] for k, c in enumerate(cols) for p in probs for step in (0, 1)
              if size[k] and (size[k] - 1) * float(p) + step < size[k]}
    ranks = {(c, place): _Rank(c, place, n) for (c, place), n in wanted.items()}
    while wide := [r for r in ranks.values() if r.value is None and r.inside > FEW]:
        _narrow(df, wide)
    rest = [r for r in ranks.values() if r.value is None]
    spans = sorted({r.between for r in rest})
    if spans:
        found = dict(zip(spans, select_sql(df, [f"sort_array(collect_list({s})) AS v{k}" for k, s in enumerate(spans)]).first(), strict=True))
        for rank in rest:
            rank.value = found[rank.between][rank.place]

    def quantile(c: str, n: int, p: float) -> float | None:
        if not n:
            return None
        place = (n - 1) * float(p)
        low, part = int(place), place - int(place)
        value = ranks[c, low].value
        return value + part * (ranks[c, low + 1].value - value) if part else value

    return {c: [quantile(c, size[k], p) for p in probs] for k, c in enumerate(cols)}
