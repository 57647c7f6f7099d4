"""K-means clustering of team shapes, such as a compact low block or a spread-out high line."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.operators.players import LINEUP_KEY, deduplicate_player_rows

SHAPE_FEATURES = ("advance_m", "width_m", "depth_m")
NUM_SHAPE_CLUSTERS = 6
MIN_PLAYERS = 10

Centroid = Sequence[float]


def compute_team_shapes(frames: DataFrame) -> DataFrame:
    """Compute advance, width and depth per live frame for each team with at least `MIN_PLAYERS` tracked players."""
    teams = aggregate(
        deduplicate_player_rows(frames.filter("live")).filter(
            "player_x IS NOT NULL AND player_y IS NOT NULL"
        ),
        LINEUP_KEY,
        players="count(*)",
        advance_m="IF(team = 'away', -1, 1) * avg(player_x)",
        width_m="max(player_x) - min(player_x)",
        depth_m="max(player_y) - min(player_y)",
    )
    return teams.filter(f"players >= {MIN_PLAYERS}").drop("players")


def fit_centroids(
    shapes: DataFrame, num_clusters: int = NUM_SHAPE_CLUSTERS
) -> DataFrame:
    """Fit k-means and return the centroids, numbered in ascending order of `advance_m`.

    Returns fewer than `num_clusters` centroids only if there are fewer distinct shapes.
    """
    centroids: list[Centroid] = []
    if not shapes.isEmpty():
        features = shapes.select(
            array_to_vector(F.array(*SHAPE_FEATURES)).alias("features")
        )
        model = KMeans(k=num_clusters, maxIter=40, tol=0.1, seed=1).fit(features)
        centroids = [
            centroid.tolist()
            for centroid, size in zip(
                model.clusterCenters(), model.summary.clusterSizes
            )
            if size
        ]
    # K-means initialization samples rows, so it can miss rare shapes in heavily duplicated data.
    while 0 < len(centroids) < num_clusters and (
        outlier := _find_farthest_shape(shapes, centroids)
    ):
        centroids.append(list(outlier))

    schema = pa.schema(
        [
            ("shape_cluster", pa.int32()),
            *((name, pa.float64()) for name in SHAPE_FEATURES),
        ]
    )
    rows = [
        dict(zip(schema.names, (cluster_id, *centroid)))
        for cluster_id, centroid in enumerate(sorted(centroids))
    ]
    return shapes.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def assign_shape_clusters(shapes: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add the `shape_cluster` of the nearest centroid. The few centroids are inlined in the query plan."""
    centroids = [
        centroid
        for _, *centroid in sorted(
            centroids_df.select("shape_cluster", *SHAPE_FEATURES).collect()
        )
    ]
    return shapes.selectExpr(
        "*",
        f"{_nearest_centroid(centroids) + '.number' if centroids else 'INT(NULL)'} AS shape_cluster",
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> str:
    """Build a SQL expression for the nearest centroid's index (`number`) and squared distance (`squared`)."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHAPE_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = ", ".join(
        f"struct({distance} AS squared, {cluster_id} AS number)"
        for cluster_id, distance in enumerate(distance_exprs)
    )
    return f"array_min(array({candidates}))"


def _find_farthest_shape(
    shapes: DataFrame, centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the shape farthest from its nearest centroid, or None if all match one within rounding error."""
    squared_distance = f"{_nearest_centroid(centroids)}.squared"
    return (
        shapes.filter(f"{squared_distance} > 1e-18")
        .selectExpr(f"max_by(array({', '.join(SHAPE_FEATURES)}), {squared_distance})")
        .first()[0]
    )
