"""K-means clustering that is deterministic regardless of partitioning.

Spark ML's k-means seeds each partition separately and may return empty clusters. This
implementation derives all randomness from a hash of the row id and reinitializes empty clusters.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    every,
    from_json,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from seriesprep.session import materialize

Centres = list[list[float]]

# The clustering has converged once every point's distance to its assigned centre is within this
# factor of its distance to the nearest centre.
_CONVERGENCE_FACTOR = 1.005
_CONVERGENCE_MARGIN = 1e-10
_MAX_ITERATIONS = 1000


def cluster(
    df: DataFrame, id_col: str, features_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Cluster the ``features_col`` arrays, adding ``cluster_id`` and ``distance`` to the centroid.

    Produces ``k`` clusters, or one per distinct point if there are fewer than ``k``. Clusters are
    numbered from 0 in order of their minimum ``id_col``.
    """
    points = materialize(df)
    features = col(features_col)
    centres = _fill_centres(points, id_col, features, [], k, seed)
    clustering = _assign_clusters(points, id_col, features, centres, earlier=centres)
    for _ in range(_MAX_ITERATIONS):
        next_centres = _fill_centres(
            points, id_col, features, clustering.means, len(centres), seed
        )
        next_clustering = _assign_clusters(
            points, id_col, features, next_centres, earlier=centres
        )
        if next_clustering.confirms_earlier and len(clustering.means) == len(centres):
            centre_index = _nearest_centre_index(_distances(features, centres))
            cluster_ids = lit(clustering.numbers).cast("array<int>")
            distance = _distances(features, clustering.means)[centre_index]
            return points.withColumns(
                {"cluster_id": cluster_ids[centre_index], "distance": distance}
            )
        centres = next_centres
        clustering = next_clustering
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


@dataclass(frozen=True)
class _Clustering:
    """The non-empty clusters from one assignment step, ordered by centre index."""

    means: Centres
    lowest_ids: list
    confirms_earlier: bool

    @property
    def numbers(self) -> list[int]:
        """Cluster ids, assigned by ranking the clusters on their minimum row id."""
        return [sorted(self.lowest_ids).index(min_id) for min_id in self.lowest_ids]


def _assign_clusters(
    points: DataFrame, id_col: str, features: Column, centres: Centres, earlier: Centres
) -> _Clustering:
    """Assign points to their nearest centre and collect one summary row per cluster.

    The same pass checks whether the assignment to the ``earlier`` centres had already converged.
    """
    distances = col("_distances")
    max_distance = array_min(distances) * _CONVERGENCE_FACTOR + _CONVERGENCE_MARGIN
    n_dims = len(centres[0]) if centres else 0
    with_distances = points.withColumns(
        {
            "_distances": _distances(features, centres),
            "_earlier": _distances(features, earlier),
        }
    )
    clusters = with_distances.groupBy(_nearest_centre_index(distances)).agg(
        array(*(avg(features[dim]) for dim in range(n_dims))).alias("mean"),
        F.min(id_col).alias("lowest_id"),
        every(distances[_nearest_centre_index(col("_earlier"))] <= max_distance).alias(
            "is_settled"
        ),
    )
    rows = sorted(clusters.collect())
    return _Clustering(
        means=[row.mean for row in rows],
        lowest_ids=[row.lowest_id for row in rows],
        confirms_earlier=all(row.is_settled for row in rows),
    )


def _fill_centres(
    points: DataFrame,
    id_col: str,
    features: Column,
    centres: Centres,
    k: int,
    seed: int,
) -> Centres:
    """Sample centres until there are ``k``, weighting points by squared distance (k-means++)."""
    while len(centres) < k:
        min_distance = array_min(_distances(features, centres)) if centres else lit(1.0)
        row_hash = pmod(xxhash64(lit(seed), lit(len(centres)), id_col), 2**31)
        sampling_key = min_distance / sqrt(-log((row_hash + 0.5) / 2**31))
        sampled = (
            points.where(min_distance > 0)
            .orderBy(sampling_key.desc(), id_col)
            .select(features)
            .first()
        )
        if sampled is None:
            break
        centres = [*centres, sampled[0]]
    return centres


def _distances(features: Column, centres: Centres) -> Column:
    def distance_to(centre: Column) -> Column:
        squared_diffs = zip_with(features, centre, lambda a, b: (a - b) * (a - b))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(json.dumps(centres)), "array<array<double>>"), distance_to
    )


def _nearest_centre_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")
