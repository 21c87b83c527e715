"""Periods in which a word is used far more than usual.

Each word is calm or bursting on each day.  A burst expects the word in twice its usual share of the
texts, and its beginning has a price, so that single days by chance do not count.  The cheapest
assignment is found for many words at once, day by day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.functions import text as X

WORDS = 2048  # judged at once


def bursting(gain: np.ndarray, price: float) -> np.ndarray:
    """For each row of daily gains of a burst over calm, the days of the best bursts, ties to fewer days."""
    calm, burst = np.zeros(len(gain)), np.full(len(gain), -np.inf)  # best totals so far
    calm_days, burst_days = np.zeros(len(gain), int), np.zeros(len(gain), int)
    stays, ends = np.zeros(gain.shape, bool), np.zeros(gain.shape, bool)
    for day in range(gain.shape[1]):
        stay = (burst > calm - price) | ((burst == calm - price) & (burst_days < calm_days))
        end = (burst > calm) | ((burst == calm) & (burst_days < calm_days))
        stays[:, day], ends[:, day] = stay, end
        burst, calm = np.where(stay, burst, calm - price) + gain[:, day], np.where(end, burst, calm)
        burst_days, calm_days = np.where(stay, burst_days, calm_days) + 1, np.where(end, burst_days, calm_days)
    now = (burst > calm) | ((burst == calm) & (burst_days < calm_days))
    found = np.zeros(gain.shape, bool)
    for day in range(gain.shape[1] - 1, -1, -1):
        found[:, day] = now
        now = np.where(now, stays[:, day], ends[:, day])
    return found


def word_bursts(objects: DataFrame) -> DataFrame:
    """``word, first_day, last_day, weight`` of every burst; ``weight`` is how much better it explains its days.

    Days without texts are skipped.  The driver holds one number per day.
    """
    objects = L.as_utc_instant(objects, "event_time").select(L.utc_date("event_time").alias("day"), "text")
    days = sorted((r.day, r.n) for r in objects.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect())
    texts = np.array([n for _, n in days], float)
    held = objects.select("day", F.explode(F.array_distinct(X.clean_words("text", "whitespace"))).alias("word"))
    counts = held.groupBy("word", "day").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(F.collect_list(F.struct("day", "n")).alias("held"))
    place = {day: k for k, (day, _) in enumerate(days)}

    def judge(batches):
        for batch in batches:
            for at in range(0, len(batch), WORDS):
                part = batch.slice(at, WORDS)
                used = np.zeros((len(part), len(texts)))
                for row, seen in enumerate(part.column("held").to_pylist()):
                    used[row, [place[s["day"]] for s in seen]] = [s["n"] for s in seen]
                share = used.sum(1, keepdims=True) / texts.sum()
                rare = np.minimum(share, 0.49)  # a share of half or more cannot double
                gain = used * np.log(2) + (texts - used) * (np.log1p(-2 * rare) - np.log1p(-rare))
                on = bursting(gain, np.log(len(texts))) & (2 * share < 1)
                edge = np.diff(np.pad(on, ((0, 0), (1, 1))).astype(np.int8))
                (row, first), (_, after) = np.nonzero(edge == 1), np.nonzero(edge == -1)
                total = np.pad(np.cumsum(gain, 1), ((0, 0), (1, 0)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("word").take(pa.array(row)), pa.array([days[k][0] for k in first], pa.date32()),
                     pa.array([days[k - 1][0] for k in after], pa.date32()), pa.array(total[row, after] - total[row, first])],
                    ["word", "first_day", "last_day", "weight"])

    return counts.mapInArrow(judge, "word string, first_day date, last_day date, weight double")
