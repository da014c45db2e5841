"""Cluster spend series by weekly seasonality using k-means.

Two runs of Lloyd's algorithm share each pass over the profiles, and the run with the lower squared error is kept. One
is initialised from equal-sized buckets by weekend share, the other from the global mean and the farthest profiles.
Each iteration is one aggregation yielding a row per centre. Sums are exact, so results do not depend on partitioning.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    weekday,
    when,
)

from billfold.domain import SERIES_KEY
from billfold.functions.money import total
from billfold.operators.ordered import OrderedGroups, count_if_agg
from billfold.session import materialize
from billfold.sources.storage import publish_table

Centres = list[list[float]]

CLUSTERS = 4
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_MIN_AMOUNTS_PER_WEEKDAY = 2
_MAX_ITERATIONS = 1_000
# A run has converged when no centre moves by more than this fraction of the minimum distance between centres.
_CONVERGENCE_TOLERANCE = 1e-4


def weekly_profiles(clean: DataFrame) -> DataFrame:
    """Return each series' mean positive amount by weekday, normalised to sum to 1."""
    weekday_amounts = [
        when(weekday("start_date") == index, col("amount"))
        for index in range(len(WEEKDAYS))
    ]
    means = (
        clean.where(col("amount") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            least(*map(count, weekday_amounts)).alias("fewest"),
            *(
                try_divide(total(amount).cast("double"), count(amount)).alias(day)
                for day, amount in zip(WEEKDAYS, weekday_amounts, strict=True)
            ),
        )
        .where(col("fewest") >= _MIN_AMOUNTS_PER_WEEKDAY)
    )
    weekly_total = sum(map(col, WEEKDAYS))
    # Round so that series differing only in scale get identical profiles.
    return means.select(
        *SERIES_KEY,
        *(F.round(col(day) / weekly_total, 14).alias(day) for day in WEEKDAYS),
    )


def cluster_profiles(
    clean: DataFrame, path: str, n_clusters: int = CLUSTERS
) -> DataFrame:
    """Write each cluster's mean profile and size to `path`; return each series' cluster and distance to its centre."""
    profiles = materialize(
        weekly_profiles(clean).withColumn(
            "weekend_share", col("saturday") + col("sunday")
        )
    )
    assigned = profiles.withColumn(
        "cluster_id", _nearest_centre(_fit_centres(profiles, n_clusters))["cluster_id"]
    )
    summary = assigned.groupBy("cluster_id").agg(
        _mean_profile(), count("*").alias("size")
    )
    # The summary has one row per cluster, so it is safe to broadcast.
    with_centres = assigned.join(broadcast(publish_table(summary, path)), "cluster_id")
    distance = sqrt(_squared_distance(col("profile")))
    return with_centres.select(
        *SERIES_KEY, "weekend_share", "cluster_id", distance.alias("distance")
    )


def _fit_centres(profiles: DataFrame, n_clusters: int) -> Centres:
    runs = [[[1 / len(WEEKDAYS)] * len(WEEKDAYS)]]
    n_profiles = profiles.count()
    if not n_profiles:
        return runs[0]
    runs.append(_initial_centres(profiles, n_profiles, n_clusters))
    converged_runs = []
    summary_aggs = _cluster_summary()
    for _ in range(_MAX_ITERATIONS):
        nearest = profiles.select(
            *WEEKDAYS,
            posexplode(array(*map(_nearest_centre, runs))).alias("run", "nearest"),
        )
        rows = nearest.groupBy("run", "nearest.cluster_id").agg(*summary_aggs).collect()
        active_runs = []
        for run_index, centres in enumerate(runs):
            summaries = sorted(row for row in rows if row.run == run_index)
            new_centres = _update_centres(summaries, n_clusters)
            if _has_converged(centres, new_centres):
                converged_runs.append((sum(row.error for row in summaries), centres))
            else:
                active_runs.append(new_centres)
        if not (runs := active_runs):
            return min(converged_runs)[1]
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} steps.")


def _initial_centres(profiles: DataFrame, n_profiles: int, n_clusters: int) -> Centres:
    """Split the profiles into equal-sized buckets by weekend share and return each bucket's mean."""
    ordered = OrderedGroups.of(
        profiles.withColumn("all", lit(0)), ["all"], ["weekend_share", *SERIES_KEY]
    )
    ranked = ordered.look_back(rank=count_if_agg(lit(True))).rows()
    buckets = ranked.groupBy(floor(col("rank") * n_clusters / n_profiles)).agg(
        _mean_profile()
    )
    return [row.profile for row in sorted(buckets.collect())]


def _update_centres(summaries: Sequence[Row], n_clusters: int) -> Centres:
    """Return the cluster means. If a cluster is missing or empty, seed one with the profile farthest from its centre."""
    means = [row.profile for row in summaries]
    seed_candidates = [row.farthest for row in summaries if row.is_mixed]
    return (
        [*means, max(seed_candidates).profile]
        if seed_candidates and len(means) < n_clusters
        else means
    )


def _has_converged(centres: Centres, updated: Centres) -> bool:
    min_dist = min(
        (math.dist(a, b) for a, b in combinations(updated, 2)), default=math.inf
    )
    return (
        len(updated) == len(centres)
        and max(map(math.dist, centres, updated)) <= min_dist * _CONVERGENCE_TOLERANCE
    )


def _mean_profile() -> Column:
    means = (
        F.sum(col(day).cast("decimal(16,14)")).cast("double") / count("*")
        for day in WEEKDAYS
    )
    return array(*means).alias("profile")


def _cluster_summary() -> list[Column]:
    profile = array(*WEEKDAYS)
    return [
        _mean_profile(),
        F.sum(col("nearest.error").cast("decimal(24,22)")).alias("error"),
        F.max(struct("nearest.error", profile.alias("profile"))).alias("farthest"),
        (F.min(profile) != F.max(profile)).alias("is_mixed"),
    ]


def _squared_distance(centre: Column) -> Column:
    return sum(F.pow(col(day) - centre[index], 2) for index, day in enumerate(WEEKDAYS))


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared distance to the nearest centre (`error`) and that centre's `cluster_id`."""

    def build_candidate(centre: Column, cluster_id: Column) -> Column:
        return struct(
            _squared_distance(centre).alias("error"), cluster_id.alias("cluster_id")
        )

    return array_min(transform(lit(centres), build_candidate))
