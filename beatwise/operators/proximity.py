"""Incidents that lie close together, counted without comparing incidents one by one.

Incidents share few points, so points with a count per month stand for them.  Points within
reach of each other are found through cubes of space as wide as the reach: a straight line is
never longer than the way along the ground, so such points lie in the same or adjacent cubes.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions import month_of, norm_label, year_of

EARTH_METRES = 6_371_000.0
#: Upper ends of the distance bands in metres; the first holds equal points.
BANDS = (0, 200, 400, 600, 800, 1000)
MOST_LAG = 12


def great_circle(longitude: Column, latitude: Column, longitude2: Column, latitude2: Column) -> Column:
    """Metres along the ground between two points given in degrees."""
    lat, lat2 = F.radians(latitude), F.radians(latitude2)
    half = F.pow(F.sin((lat2 - lat) / 2), 2) + F.cos(lat) * F.cos(lat2) * F.pow(F.sin(F.radians(longitude2 - longitude) / 2), 2)
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def with_cube(points: DataFrame, metres: float) -> DataFrame:
    """Add the cube of space that each point lies in, as three numbers."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    return points.withColumns({name: F.floor(EARTH_METRES * axis / metres) for name, axis in axes.items()})


def close_pairs(points: DataFrame, metres: float) -> DataFrame:
    """Unordered pairs of rows with different points at most ``metres`` apart, and their ``distance``.

    The second row's columns end in ``2``.
    """
    own = with_cube(points, metres * 1.001)
    # Half of the adjacent cubes, so that each pair meets once; within a cube the points' order decides.
    steps = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    near = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("xyz", step)]) for step in steps]))
    first = own.withColumn("_step", near).withColumns({f"_{a}": F.col(f"_{a}") + F.col(f"_step.{a}") for a in "xyz"})
    second = own.withColumnsRenamed({c: f"{c}2" for c in points.columns})
    within = F.struct("_step.x", "_step.y", "_step.z") == F.struct(F.lit(0), F.lit(0), F.lit(0))
    ordered = F.struct("longitude", "latitude") < F.struct("longitude2", "latitude2")
    distance = great_circle(F.col("longitude"), F.col("latitude"), F.col("longitude2"), F.col("latitude2"))
    return (
        first.join(second, ["_x", "_y", "_z"])
        .filter(~within | ordered)
        .withColumn("distance", distance)
        .filter(F.col("distance") <= metres)
        .drop("_x", "_y", "_z", "_step")
    )


def located_incidents(clean: DataFrame, shared: DataFrame, crime_type: str | None = None) -> DataFrame:
    """Surviving incidents with both coordinates, without ids that two forces filed."""
    rows = clean.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if crime_type is not None:
        rows = rows.filter(norm_label("crime_type") == crime_type.strip().lower())
    return rows.join(shared, "crime_id", "left_anti")


def _by_lag(pairs: DataFrame, *keys: str) -> DataFrame:
    """Pairs of incidents per lag, from months with their counts; a month meets itself only once."""
    count = F.when(F.col("same"), F.shiftright(F.col("n") * (F.col("n") - 1), 1)).otherwise(F.col("n") * F.col("n2"))
    return pairs.groupBy(*keys, F.abs(F.col("at2") - F.col("at")).cast("int").alias("lag")).agg(F.sum(count).alias("pairs"))


def near_repeats(incidents: DataFrame, bands: tuple[int, ...] = BANDS, most_lag: int = MOST_LAG) -> DataFrame:
    """Pairs of incidents per distance band and months between them, beside what chance would give.

    ``expected`` is the band's pairs at any lag times the lag's share of all pairs at any distance.
    """
    at = year_of("month_key") * 12 + month_of("month_key")
    points = incidents.groupBy("longitude", "latitude", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    months = points.groupBy("at").agg(F.sum("n").alias("n"))

    def with_itself(rows: DataFrame, *on: str) -> DataFrame:
        other = rows.select(*[F.col(c).alias(f"{c}2") for c in rows.columns])
        same_place = [F.col(c) == F.col(f"{c}2") for c in on]
        return rows.join(other, [*same_place, F.col("at") <= F.col("at2")]).withColumn("same", F.col("at") == F.col("at2"))

    apart = close_pairs(points, bands[-1]).withColumn("same", F.lit(False))
    band = F.lit(bands[-1])
    for metres in reversed(bands[1:-1]):
        band = F.when(F.col("distance") <= metres, metres).otherwise(band)
    counted = _by_lag(apart.withColumn("max_metres", band), "max_metres").unionByName(
        _by_lag(with_itself(points, "longitude", "latitude").withColumn("max_metres", F.lit(bands[0])), "max_metres")
    )
    by_band = counted.groupBy("max_metres").agg(F.sum("pairs").alias("_band"))
    by_lag = _by_lag(with_itself(months)).withColumnRenamed("pairs", "_lag")
    total = months.agg((F.sum("n") * (F.sum("n") - 1) / 2).alias("_all"))
    cells = incidents.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, bands))).alias("max_metres")).select(
        "max_metres", F.explode(F.sequence(F.lit(0), F.lit(most_lag))).alias("lag")
    )
    joined = cells.join(counted, ["max_metres", "lag"], "left").join(by_band, "max_metres", "left").join(by_lag, "lag", "left").join(F.broadcast(total))
    observed, chance = F.coalesce("pairs", F.lit(0)), F.coalesce("_band", F.lit(0)) * F.coalesce("_lag", F.lit(0)).cast("double")
    expected = F.try_divide(chance, F.col("_all"))
    return joined.select(
        F.col("max_metres").cast("int").alias("max_metres"), F.col("lag").cast("int").alias("lag"),
        observed.cast("long").alias("observed"), expected.alias("expected"), F.try_divide(observed.cast("double"), expected).alias("ratio"),
    )
