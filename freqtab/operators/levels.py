"""Series of monthly counts cut into runs at one level."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cut(counts: Sequence[int], days: Sequence[int]) -> list[int]:
    """Where each run of the cheapest cut begins, by exact search over all cuts.

    A run with S events in D days costs ``3 ln(M) - 2 S ln(S / D)``, M being the
    number of months: twice the negative log-likelihood of a steady rate, less
    what all cuts share, and a price for each further run. Equal costs go to
    fewer runs, then to earlier cuts.
    """
    price = 3 * log(len(counts))
    # For each number of months: the least cost, and the runs that reach it.
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(counts) + 1):
        events = length = 0
        choices = []
        for begin in reversed(range(end)):
            events, length = events + counts[begin], length + days[begin]
            cost, begins = best[begin]
            choices.append((cost + price - (2 * events * log(events / length) if events else 0), [*begins, begin]))
        # Sums that differ by rounding alone are equal.
        best.append(min(choices, key=lambda c: (round(c[0], 6), len(c[1]), c[1])))
    return best[-1][1]


def level_runs(monthly: DataFrame, key_col: str) -> DataFrame:
    """``(key, run, first_month, last_month, n, per_day, change)`` for each key's runs of months at one level.

    ``monthly`` has ``(key, month, n)``, months as their first days; months
    without a row count 0, from the earliest to the latest of all keys.
    ``change`` is the relative change of ``per_day`` on the run before. One
    task holds the months of one key.
    """
    ends = monthly.agg(F.min("month"), F.max("month")).first()
    months = pd.date_range(*ends, freq="MS") if ends[0] else pd.DatetimeIndex([])
    days = months.days_in_month.tolist()

    def runs(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        n = pd.Series(series["n"].to_numpy(), index=pd.to_datetime(series["month"])).reindex(months, fill_value=0)
        begins = best_cut(n.tolist(), days)
        rows, before = [], None
        for run, (begin, end) in enumerate(zip(begins, [*begins[1:], len(months)]), 1):
            total = int(n.iloc[begin:end].sum())
            per_day = total / sum(days[begin:end])
            rows.append((key[0], run, months[begin].date(), months[end - 1].date(), total, per_day, (per_day - before) / before if before else None))
            before = per_day
        return pd.DataFrame(rows, columns=[key_col, "run", "first_month", "last_month", "n", "per_day", "change"])

    return monthly.groupBy(key_col).applyInPandas(
        runs, f"`{key_col}` {monthly.schema[key_col].dataType.simpleString()}, run int, first_month date, last_month date, n bigint, per_day double, change double")
