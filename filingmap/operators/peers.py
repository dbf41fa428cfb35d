"""Groups of companies whose requests come from a like mix of countries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.session import materialize

# Companies that the first centres are chosen from, the rounds at most, and the
# share of companies that may still change their group in the last one.
SAMPLE, ROUNDS, UNSETTLED = 5000, 50, 0.002


def country_shares(counts: DataFrame) -> DataFrame:
    """(cik, places, shares): each country's share of a company's requests, as positions and values.

    A missing country counts as one of its own. There are as many positions as
    countries in the table; their order is that of the codes.
    """
    totals = materialize(counts.where(F.col("count") > 0).groupBy("cik", "country_iso_code")
                         .agg(F.sum("count").alias("total")), "country-totals")
    # One row a country.
    code = F.coalesce(F.concat(F.lit("="), "country_iso_code"), F.lit(""))
    countries = sorted(row[0] for row in totals.select(code).distinct().collect())
    places = F.create_map(*[F.lit(x) for pair in zip(countries, range(len(countries)), strict=True) for x in pair]
                          ) if countries else F.lit(None).cast("map<string,int>")
    share = F.struct(places[code].alias("place"), "total")
    whole = F.sum("total")
    return (totals.groupBy("cik").agg(F.sort_array(F.collect_list(share)).alias("held"), whole.alias("whole"))
            .select("cik", F.col("held.place").alias("places"),
                    F.transform("held.total", lambda total: total / F.col("whole")).alias("shares")))


def _profiles(batch: pd.DataFrame, width: int) -> np.ndarray:
    """One row of shares for each company."""
    profiles = np.zeros((len(batch), width))
    many = batch.places.map(len)
    if many.sum():
        profiles[np.repeat(np.arange(len(batch)), many), np.concatenate(batch.places.to_numpy())] = np.concatenate(
            batch.shares.to_numpy())
    return profiles


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each profile to each centre."""
    return np.maximum((profiles**2).sum(1)[:, None] - 2 * profiles @ centres.T + (centres**2).sum(1), 0)


def first_centres(profiles: np.ndarray, groups: int) -> np.ndarray:
    """Up to ``groups`` different profiles, each chosen with odds by its squared distance to those before."""
    profiles, many = np.unique(profiles, axis=0, return_counts=True)
    dice = np.random.default_rng(0)
    centres = profiles[[many.argmax()]]
    while len(centres) < min(groups, len(profiles)):
        apart = _distances(profiles, centres).min(1)
        apart[(profiles[:, None] == centres).all(2).any(1)] = 0
        odds = apart * many
        centres = np.append(centres, profiles[[dice.choice(len(profiles), p=odds / odds.sum())]], axis=0)
    return centres


def company_groups(counts: DataFrame, groups: int = 8) -> DataFrame:
    """(cik, peer_group, companies, distance) of every company with requests.

    Each company goes to the group with the nearest centre, and each centre to
    the mean of its companies, until hardly a company changes its group. The
    distance is to the mean of the companies returned for the group. With fewer
    different profiles than ``groups``, there are as many groups as profiles.

    A group that runs empty starts again at the company farthest from its
    centre. Only sums per group and country leave a task.
    """
    shares = materialize(country_shares(counts), "country-shares")
    spark = counts.sparkSession
    result = "cik string, peer_group int, companies long, distance double"
    width = (shares.select(F.max(F.array_max("places"))).first()[0] or 0) + 1
    sample = shares.orderBy(F.xxhash64("cik"), "cik").limit(SAMPLE).toPandas()
    if not len(sample):
        return spark.createDataFrame([], result)
    centres = first_centres(_profiles(sample, width), groups)
    while len(centres) < groups:  # rare profiles may be missing from the sample
        far = _farthest(shares, centres)
        if far is None:
            break
        centres = np.append(centres, [far], axis=0)
    before = None
    for _ in range(ROUNDS):
        sums, sizes, moved = _totals(shares, centres, before)
        empty = np.flatnonzero(sizes == 0)
        before = centres
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        if len(empty):
            centres[empty[0]] = _farthest(shares, np.delete(centres, empty[0], axis=0))
        elif moved <= UNSETTLED * sizes.sum():
            break
    shared = spark.sparkContext.broadcast((before, centres, sizes))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen_by, means, many = shared.value
        for batch in batches:
            profiles = _profiles(batch, width)
            group = _distances(profiles, chosen_by).argmin(1)
            yield pd.DataFrame({"cik": batch.cik, "peer_group": group, "companies": many[group],
                                "distance": np.sqrt(((profiles - means[group])**2).sum(1))})

    return shares.mapInPandas(place, result)


def _totals(shares: DataFrame, centres: np.ndarray, before: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, float]:
    """Summed profiles and number of the companies nearest to each centre, and how many had another group before."""
    width = centres.shape[1]
    shared = shares.sparkSession.sparkContext.broadcast((centres, before))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, earlier = shared.value
        sums, sizes, moved = np.zeros_like(here), np.zeros(len(here)), 0
        for batch in batches:
            profiles = _profiles(batch, width)
            group = _distances(profiles, here).argmin(1)
            np.add.at(sums, group, profiles)
            sizes += np.bincount(group, minlength=len(sizes))
            moved += len(group) if earlier is None else (group != _distances(profiles, earlier).argmin(1)).sum()
        yield pd.DataFrame({"part": [np.concatenate([sums.ravel(), sizes, [moved]])]})

    # As many rows as groups and countries.
    added = (shares.mapInPandas(add_up, "part array<double>").select(F.posexplode("part").alias("at", "value"))
             .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas().value.to_numpy())
    cut = centres.size
    return added[:cut].reshape(centres.shape), added[cut:-1], added[-1]


def _farthest(shares: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """The profile farthest from all centres, or None if each lies on one."""
    width = centres.shape[1]
    shared = shares.sparkSession.sparkContext.broadcast(centres)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                profiles = _profiles(batch, width)
                apart = _distances(profiles, shared.value).min(1)
                yield pd.DataFrame({"apart": [apart.max()], "profile": [profiles[apart.argmax()]]})

    far = (shares.mapInPandas(measure, "apart double, profile array<double>")
           .orderBy(F.desc("apart"), "profile").first())
    return np.array(far.profile) if far and far.apart > 1e-12 else None
