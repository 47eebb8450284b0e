"""Stretches of steady drilling rate: where a series by depth breaks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boreline.functions.columns import on_bottom


def steady_stretches(values: np.ndarray) -> list[int]:
    """The ends of the consecutive stretches that split a series at the least cost.

    A stretch costs the squared differences from its mean, plus a fixed price:
    the log of the series' length times the mean squared step between neighbours.

    The best split up to each value follows from the best ones before it.  A
    start that already costs more than the best split so far, without its
    price, can't win later, as a stretch only gets costlier when it grows.  It is dropped, so few starts
    remain at any time and the result is still that of a full search.
    """
    n = len(values)
    price = float(np.log(n) * np.mean(np.diff(values) ** 2)) if n > 1 else 0.0
    if price == 0:
        return [n]
    centred = values - values.mean()
    sums, squares = np.concatenate(([0], np.cumsum(centred))), np.concatenate(([0], np.cumsum(centred**2)))
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    best[0] = -price
    starts = np.zeros(1, np.int64)
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + np.maximum(spread, 0)
        k = int(cost.argmin())
        best[end], last[end] = cost[k] + price, starts[k]
        starts = np.append(starts[cost <= best[end]], end)
    ends = [n]
    while last[ends[-1]]:
        ends.append(int(last[ends[-1]]))
    return ends[::-1]


def rop_by_foot(traces: DataFrame) -> DataFrame:
    """Mean rate of penetration while rotating on bottom, per well and whole foot of depth."""
    rows = traces.where(on_bottom((1,)) & (F.col("rop") >= 0) & F.col("hole_depth").isNotNull())
    return rows.groupBy("well_info_id", F.floor("hole_depth").alias("foot")).agg(F.avg("rop").alias("rop"))


def rop_depth_breaks(traces: DataFrame) -> DataFrame:
    """Split each well's drilling rate by depth into stretches of steady rate.

    Readings are first averaged by foot, so a well is a group of as many rows
    as it is deep in feet, however long its record.
    """
    def split(well: pd.DataFrame) -> pd.DataFrame:
        well = well.sort_values("foot")
        feet, rop = well["foot"].to_numpy(), well["rop"].to_numpy()
        ends = np.array(steady_stretches(rop))
        starts = np.concatenate(([0], ends[:-1]))
        return pd.DataFrame({"well_info_id": well["well_info_id"].iloc[0], "top_foot": feet[starts], "bottom_foot": feet[ends - 1],
                             "feet": ends - starts, "mean_rop": [rop[a:b].mean() for a, b in zip(starts, ends)]})

    return rop_by_foot(traces).groupBy("well_info_id").applyInPandas(
        split, "well_info_id bigint, top_foot bigint, bottom_foot bigint, feet bigint, mean_rop double")
