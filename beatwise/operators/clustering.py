"""Spatial hotspot clusters of incident points, per year.

Points are counted on a square grid of ``cell_deg`` degrees.  A cell is dense when it
holds at least ``density_factor`` times the year's mean count per occupied cell, so
the rule does not depend on the data volume.  Dense cells that touch (including
diagonally) form one cluster.  Clusters are found by min-label propagation: each
round, every dense cell takes the smallest label among itself and its dense
neighbours and then its label's own label (pointer jumping), until no label changes.
Each round is a few joins and a grouped minimum over the dense cells only,
checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets of a cell's eight neighbours and itself.
NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

_OFFSET = 1 << 20


def _cell_id(cx, cy) -> F.Column:
    return ((cx + _OFFSET).cast("long") * F.lit(1 << 21) + (cy + _OFFSET)).cast("long")


def point_cells(points: DataFrame, cell_deg: float) -> DataFrame:
    """Per year and grid cell: incidents and coordinate sums and ranges."""
    p = points.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "year", "longitude", "latitude",
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cx"),
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("cy"),
    )
    return p.groupBy("year", "cx", "cy").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("longitude").alias("sum_lon"), F.sum("latitude").alias("sum_lat"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
    )


def dense_cells(cells: DataFrame, density_factor: float) -> DataFrame:
    mean = cells.groupBy("year").agg(F.avg("incidents").alias("_mean"))
    return cells.join(mean, "year").filter(F.col("incidents") >= F.lit(density_factor) * F.col("_mean")).drop("_mean")


def connected_cells(dense: DataFrame) -> DataFrame:
    """Label every dense cell with the smallest cell id of its connected cluster."""
    cells = dense.select("year", "cx", "cy", _cell_id(F.col("cx"), F.col("cy")).alias("cell"))
    offsets = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS]))
    probes = cells.select("year", "cell", "cx", "cy", offsets.alias("o")).select(
        "year", "cell", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy")
    )
    edges = probes.join(cells.select("year", "cx", "cy", F.col("cell").alias("other")), ["year", "cx", "cy"]).select(
        "year", "cell", "other"
    ).checkpoint()
    labels = cells.select("year", "cell", F.col("cell").alias("label")).checkpoint()
    while True:
        proposed = edges.join(labels.select("year", F.col("cell").alias("other"), F.col("label").alias("nl")), ["year", "other"]).groupBy(
            "year", "cell"
        ).agg(F.min("nl").alias("new_label"))
        stepped = labels.join(proposed, ["year", "cell"]).select(
            "year", "cell", F.least("label", "new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("_changed")
        )
        # Pointer jumping: a cell also takes its label's own label, so a long chain of
        # cells converges in logarithmically many rounds.
        parents = stepped.select("year", F.col("cell").alias("label"), F.col("label").alias("_up"))
        updated = stepped.join(parents, ["year", "label"], "left").select(
            "year", "cell", F.least("label", F.coalesce("_up", "label")).alias("label"), "_changed"
        ).checkpoint()
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    return labels


def hotspot_clusters(points: DataFrame, cell_deg: float = 0.005, density_factor: float = 3.0) -> DataFrame:
    """One row per year and cluster of dense cells, with its size and extent."""
    cells = point_cells(points, cell_deg)
    dense = dense_cells(cells, density_factor).withColumn("cell", _cell_id(F.col("cx"), F.col("cy")))
    labels = connected_cells(dense)
    joined = dense.join(labels, ["year", "cell"])
    clusters = joined.groupBy("year", "label").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("incidents").alias("incidents"),
        (F.sum("sum_lon") / F.sum("incidents")).alias("centroid_longitude"),
        (F.sum("sum_lat") / F.sum("incidents")).alias("centroid_latitude"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"),
        F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
    )
    return clusters.select(
        "year", F.col("label").alias("cluster_id"), F.col("cells").cast("long"), F.col("incidents").cast("long"),
        "centroid_longitude", "centroid_latitude", "lon_min", "lon_max", "lat_min", "lat_max",
    )
