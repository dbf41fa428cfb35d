"""What the visits of readers say about companies: likeness, joint reading, and lasting changes of interest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.operators.joins import broadcast_if_small
from filingmap.session import materialize

# Least hashes of a company's readers. Two of them make a band, and companies of a
# likeness of 0.5 share one of the 16 bands in 99% of cases.
HASHES = 32


def _companies(visits: DataFrame) -> DataFrame:
    """One row for each company of each visit."""
    return (visits.select("visit_id", "ip_net", "started_at", F.explode(F.array_distinct("ciks")).alias("cik"))
            .where(F.col("cik").isNotNull()))


def similar_companies(visits: DataFrame, similarity: float = 0.5, least: int = 5, most: int = 100) -> DataFrame:
    """Pairs of companies with largely the same readers.

    (cik, other_cik, readers, other_readers, shared, similarity), smaller key
    first; similarity is the share of both companies' readers that read both.
    Companies with fewer than ``least`` readers are left out. Readers of more
    than ``most`` companies read everything, so they say nothing about likeness
    and don't count; this also bounds how many companies a band can hold.

    Bands of least hashes give the pairs to compare, and sketches of the reader
    sets give the overlap: exact up to 4,096 readers, within a few percent beyond.
    """
    read = _companies(visits).where(F.col("ip_net").isNotNull()).select("cik", "ip_net").distinct()
    bulk = read.groupBy("ip_net").count().where(F.col("count") > most).select("ip_net")
    least_hashes = [F.min(F.xxhash64("ip_net", F.lit(n))) for n in range(HASHES)]
    known = materialize(read.join(broadcast_if_small(bulk), "ip_net", "left_anti").groupBy("cik").agg(
        F.count("*").alias("readers"), F.theta_sketch_agg("ip_net").alias("sketch"),
        F.array(*least_hashes).alias("hashes")).where(F.col("readers") >= least), "reader-sketches")
    bands = F.array(*[F.xxhash64(F.lit(n), F.get("hashes", n), F.get("hashes", n + 1)) for n in range(0, HASHES, 2)])
    banded = known.select("cik", F.explode(bands).alias("band"))
    pairs = (banded.join(banded.select("band", F.col("cik").alias("other_cik")), "band")
             .where("cik < other_cik").select("cik", "other_cik").distinct())
    other = known.select(F.col("cik").alias("other_cik"), F.col("readers").alias("other_readers"),
                         F.col("sketch").alias("other_sketch"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "other_sketch"))
    return (pairs.join(known, "cik").join(other, "other_cik")
            .select("cik", "other_cik", "readers", "other_readers", shared.alias("shared"))
            .withColumn("similarity", F.col("shared") / (F.col("readers") + F.col("other_readers") - F.col("shared")))
            .where(F.col("similarity") >= similarity))


def read_together(visits: DataFrame, least_visits: int = 10, least_share: float = 0.001) -> DataFrame:
    """(companies, size, visits) of every set of two or more companies that enough visits hold whole.

    Enough are ``least_visits``, or ``least_share`` of all visits if that is
    more. Order and repeats within a visit don't matter; visits without
    companies count among all visits.
    """
    baskets = visits.select(F.coalesce(F.array_compact(F.array_distinct("ciks")), F.array().cast("array<string>"))
                            .alias("items"))
    total = baskets.count()
    if not total:
        return baskets.select(F.col("items").alias("companies"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("visits"))
    enough = max(least_visits, -(-total * round(least_share * 1e9) // 10**9))
    found = FPGrowth(itemsCol="items", minSupport=min((enough - 0.5) / total, 1.0)).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") >= enough)).select(
        F.sort_array("items").alias("companies"), F.size("items").alias("size"), F.col("freq").alias("visits"))


def lasting_levels(daily: np.ndarray, shortest: int, weight: float) -> list[int]:
    """First days of the runs that ``daily`` is best cut into; see ``change_points``.

    Works from the last day back: the best cuts from each day on are known
    before the days in front of it are looked at.
    """
    days = len(daily)
    total, squares = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (daily, np.square(daily, dtype=float)))
    penalty = weight * (np.square(np.diff(daily), dtype=float).mean() / 2 if days > 1 else 0.0)
    cost, runs, following = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days] = -penalty
    for start in range(days - shortest, -1, -1):
        ends = np.arange(start + shortest, days + 1)
        apart = squares[ends] - squares[start] - (total[ends] - total[start])**2 / (ends - start)
        whole = apart + penalty + cost[ends]
        equal = whole <= whole.min() + 1e-9 * (1 + squares[-1])
        best = ends[equal][np.argmin(runs[ends[equal]])]
        cost[start], runs[start], following[start] = whole[best - start - shortest], runs[best] + 1, best
    starts, day = [0], int(following[0])
    while day < days:
        starts.append(day)
        day = int(following[day])
    return starts


def change_points(visits: DataFrame, least_visits: int = 50, shortest: int = 14, weight: float = 15.0) -> DataFrame:
    """(cik, change_day, before, after): days on which a company's daily visits changed their level lastingly.

    The days from the table's first to its last visit are cut into runs of at
    least ``shortest`` days so that the squared differences from each run's
    mean, plus a penalty for each further run, add up to the least. The penalty
    is ``weight`` times the half mean squared difference between neighbouring
    days, so noisy companies need larger changes, and repeated visits change
    nothing. Equally good cuts go to fewer runs, then to earlier ones. Only
    companies with ``least_visits`` count; a task gets a company's daily sums, not its visits.
    """
    first, last = visits.select(F.min(F.to_date("started_at")), F.max(F.to_date("started_at"))).first()
    if first is None:
        return visits.sparkSession.createDataFrame([], "cik string, change_day date, before double, after double")
    days = (last - first).days + 1
    daily = (_companies(visits).groupBy("cik", F.datediff(F.to_date("started_at"), F.lit(first)).alias("day"))
             .agg(F.count("*").alias("visits")))
    enough = daily.groupBy("cik").agg(F.sum("visits").alias("n")).where(F.col("n") >= least_visits).select("cik")
    daily = daily.join(broadcast_if_small(enough), "cik", "left_semi")

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[rows.day] = rows.visits
        starts = lasting_levels(series, shortest, weight) if days >= shortest else [0]
        means = np.array([part.mean() for part in np.split(series, starts[1:])])
        return pd.DataFrame({"cik": pd.Series([rows.cik.iloc[0]] * (len(starts) - 1), dtype=object),
                             "day": np.array(starts[1:], int), "before": means[:-1], "after": means[1:]})

    changed = daily.groupBy("cik").applyInPandas(changes, "cik string, day int, before double, after double")
    return changed.select("cik", F.date_add(F.lit(first), F.col("day")).alias("change_day"), "before", "after")
