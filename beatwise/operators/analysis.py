"""Analyses over the loaded incidents: outcome lags, rankings, shares, trends,
anomalies, weather correlations and regressions, and approximate summaries.

Counts are always aggregated before anything is ranked or joined, and rankings that
keep a top few use ``rank``/``row_number`` filters, which Spark plans as a window
group limit that also trims each task's rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions import month_of, norm_label, ratio, year_of
from beatwise.operators.marts import CATEGORY_COLUMNS, WEATHER_MEASURES

CATEGORY_NAMES = [name for name, _ in CATEGORY_COLUMNS]


def _names(borough: DataFrame) -> DataFrame:
    return borough.select("borough_id", F.col("borough_name").alias("borough"))


def outcome_lag(dim_crime: DataFrame) -> DataFrame:
    """Per incident: crime and outcome month keys and the months between them."""
    return dim_crime.select("source", "crime_id", "crime_date", "outcome_date", "months_between")


def outcome_lag_summary(categorised: DataFrame, borough: DataFrame) -> DataFrame:
    """Months to the final outcome per borough, crime year and category.

    The median is the lower middle value (``percentile_disc(0.5)``), computed from
    per-value counts, so a large group needs no sort.
    """
    g = categorised.join(_names(borough), "borough_id").withColumn("year", year_of("crime_date"))
    lag = F.col("months_between")
    return g.groupBy("borough", "year", "type_cat").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(lag).alias("with_outcome"),
        F.avg(lag).alias("mean_months"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY months_between)").cast("int").alias("median_months"),
        F.max(lag).cast("int").alias("max_months"),
        F.count_if(lag < 0).alias("negative_lags"),
    )


def outcome_category_matrix(categorised: DataFrame, borough: DataFrame) -> DataFrame:
    """Incidents per borough, year, first-outcome and final-outcome category."""
    g = categorised.join(_names(borough), "borough_id").withColumn("year", year_of("crime_date"))
    return g.groupBy("borough", "year", "first_cat", "final_cat").agg(F.count(F.lit(1)).alias("incidents"))


def unresolved_share(incidents: DataFrame, finals: DataFrame, borough: DataFrame) -> DataFrame:
    """Share of incidents per borough-month whose latest outcome is absent or pending."""
    labels = finals.select("final_outcome_id", norm_label("final_outcome").alias("_final"))
    j = incidents.join(labels, "final_outcome_id", "left")
    unresolved = (F.col("final_outcome_id") == 0) | (F.col("_final") == "under investigation")
    counts = j.groupBy("borough_id", "crime_date").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(F.coalesce(unresolved, F.lit(False))).alias("unresolved")
    )
    return counts.join(_names(borough), "borough_id").select(
        "borough", year_of("crime_date").alias("year"), month_of("crime_date").alias("month"),
        "incidents", "unresolved", ratio("unresolved", "incidents").alias("share"),
    )


def efficiency_league_table(counts: DataFrame, borough: DataFrame, population: DataFrame, weather: DataFrame) -> DataFrame:
    """Boroughs ranked each year by the share of crimes drawing a warning or penalty."""
    j = (
        counts.join(population.select("pop_id", "population"), "pop_id")
        .join(weather.select("weather_id"), "weather_id", "left_semi")
        .join(_names(borough), "borough_id")
        .withColumn("year", year_of("crime_date"))
    )
    yearly = j.groupBy("borough", "year").agg(
        F.sum("crime_count").alias("crimes"),
        F.sum(F.col("warnings") + F.col("penalties")).alias("actions"),
        F.max("population").alias("population"),
    )
    w = Window.partitionBy("year")
    per_1000 = ratio("crimes", "population") * 1000
    return yearly.select(
        "borough", "year",
        F.col("crimes").cast("long"), F.col("actions").cast("long"),
        ratio("actions", "crimes").alias("action_ratio"),
        per_1000.alias("_per_1000"),
    ).select(
        "borough", "year", "crimes", "actions", "action_ratio",
        F.rank().over(w.orderBy(F.col("action_ratio").desc_nulls_last())).cast("int").alias("rank"),
        F.rank().over(w.orderBy(F.col("_per_1000").desc_nulls_last())).cast("int").alias("rank_per_1000"),
    )


def _trend_long(trend: DataFrame) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("cat"), F.col(f"{stem}_rate").alias("rate")) for name, stem in CATEGORY_COLUMNS
    ]))
    return trend.select("borough", "year", "month", *WEATHER_MEASURES, rows.alias("r")).select(
        "borough", "year", "month", *WEATHER_MEASURES, "r.cat", "r.rate"
    )


def weather_rate_correlation(trend: DataFrame) -> DataFrame:
    """Pearson correlation of each category rate with each weather measure."""
    long = _trend_long(trend)
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in WEATHER_MEASURES]))
    pairs = long.select("cat", "rate", rows.alias("m")).select("cat", "m.measure", "rate", "m.x")
    both = pairs.filter(F.col("rate").isNotNull() & F.col("x").isNotNull())
    agg = both.groupBy("cat", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("rate", "x").alias("_r"),
        F.var_pop("rate").alias("_vy"),
        F.var_pop("x").alias("_vx"),
    )
    valid = (F.col("n") >= 2) & (F.col("_vy") > 0) & (F.col("_vx") > 0) & ~F.isnan("_r")
    return agg.select("cat", "measure", F.col("n").cast("long"), F.when(valid, F.col("_r")).alias("r"))


def weather_rate_regression(trend: DataFrame) -> DataFrame:
    """Per category, rate on temperature, rainfall and sunshine with borough intercepts.

    Borough intercepts are absorbed by centring every variable on its borough mean;
    the three slopes then solve a 3x3 normal system, written out by Cramer's rule as
    column expressions so the whole fit stays in Spark.  A singular system gives
    NULL slopes.
    """
    xs = ["temp", "rainfall", "sun_hours"]
    long = _trend_long(trend).select("cat", "borough", F.col("rate").alias("y"), *[F.col(x).cast("double").alias(x) for x in xs])
    long = long.dropna(subset=["y", *xs])
    means = long.groupBy("cat", "borough").agg(*[F.avg(c).alias(f"_m_{c}") for c in ["y", *xs]])
    c = long.join(means, ["cat", "borough"]).select(
        "cat", "y", *[(F.col(v) - F.col(f"_m_{v}")).alias(f"d_{v}") for v in ["y", *xs]]
    )
    d = {v: F.col(f"d_{v}") for v in ["y", *xs]}
    sums = c.groupBy("cat").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy_raw"),
        F.sum(d["y"] * d["y"]).alias("syy"),
        *[F.sum(d[a] * d[b]).alias(f"s_{a}_{b}") for i, a in enumerate(xs) for b in xs[i:]],
        *[F.sum(d[a] * d["y"]).alias(f"s_{a}_y") for a in xs],
    )
    def s(a, b):
        return F.col(f"s_{a}_{b}") if xs.index(a) <= xs.index(b) else F.col(f"s_{b}_{a}")

    m = [[s(a, b) for b in xs] for a in xs]
    v = [F.col(f"s_{a}_y") for a in xs]

    def det3(r):
        return (r[0][0] * (r[1][1] * r[2][2] - r[1][2] * r[2][1])
                - r[0][1] * (r[1][0] * r[2][2] - r[1][2] * r[2][0])
                + r[0][2] * (r[1][0] * r[2][1] - r[1][1] * r[2][0]))

    det = det3(m)
    scale = m[0][0] * m[1][1] * m[2][2]
    full_rank = (F.abs(det) > F.lit(1e-10) * F.abs(scale)) & (scale > 0)
    slopes = []
    for j in range(3):
        mj = [[v[i] if k == j else m[i][k] for k in range(3)] for i in range(3)]
        slopes.append(F.when(full_rank, det3(mj) / det))
    out = sums.select("cat", "n", "syy", "sy", "syy_raw", *[sl.alias(f"b{j}") for j, sl in enumerate(slopes)], *v)
    rss = F.col("syy") - (F.col("b0") * F.col("s_temp_y") + F.col("b1") * F.col("s_rainfall_y") + F.col("b2") * F.col("s_sun_hours_y"))
    tss = F.col("syy_raw") - F.col("sy") * F.col("sy") / F.col("n")
    return out.select(
        "cat",
        F.col("b0").alias("b_temp"),
        F.col("b1").alias("b_rain"),
        F.col("b2").alias("b_sun"),
        F.col("n").cast("long"),
        (F.lit(1.0) - F.try_divide(rss, F.when(tss > 0, tss))).alias("r2"),
    )


def lsoa_monthly_counts(categorised: DataFrame) -> DataFrame:
    """Incidents per census area, month and category (partial-aggregated per task)."""
    return categorised.groupBy("lsoa_code", "crime_date", "type_cat", "borough_id").agg(
        F.count(F.lit(1)).alias("incidents")
    ).select("lsoa_code", "crime_date", "type_cat", "borough_id", "incidents")


def top_lsoas_per_borough(incidents: DataFrame, borough: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` areas with most incidents per borough and year, ties at the edge kept."""
    counts = incidents.groupBy("borough_id", year_of("crime_date").alias("year"), "lsoa_code").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    w = Window.partitionBy("borough_id", "year")
    ranked = counts.withColumn("rank", F.rank().over(w.orderBy(F.col("incidents").desc()))).withColumn(
        "_total", F.sum("incidents").over(w)
    )
    return ranked.filter(F.col("rank") <= n).join(_names(borough), "borough_id").select(
        "borough", "year", "lsoa_code", "incidents", F.col("rank").cast("int"), ratio("incidents", "_total").alias("share")
    )


def crime_type_share(incidents: DataFrame, types: DataFrame, borough: DataFrame) -> DataFrame:
    """Share of each crime type in each borough's yearly incidents."""
    counts = incidents.groupBy("borough_id", year_of("crime_date").alias("year"), "crime_type_id").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    labelled = counts.join(types.select("crime_type_id", "crime_type"), "crime_type_id").groupBy(
        "borough_id", "year", "crime_type"
    ).agg(F.sum("incidents").cast("long").alias("incidents"))
    w = Window.partitionBy("borough_id", "year")
    return labelled.join(_names(borough), "borough_id").select(
        "borough", "year", "crime_type", "incidents", ratio(F.col("incidents"), F.sum("incidents").over(w)).alias("share")
    )


def borough_calendar(borough: DataFrame, start: str, end: str) -> DataFrame:
    """Every borough beside every calendar month key, generated per borough row."""
    months = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month")))
    return borough.select("borough_id", "borough_name", months.alias("_m")).select(
        "borough_id", F.col("borough_name").alias("borough"),
        (F.year("_m") * 100 + F.month("_m")).cast("int").alias("date_key"),
    )


def monthly_incidents(incidents: DataFrame, borough: DataFrame, start: str, end: str) -> DataFrame:
    """Incidents per borough and calendar month, 0 where there are none."""
    counts = incidents.groupBy("borough_id", F.col("crime_date").alias("date_key")).agg(F.count(F.lit(1)).alias("incidents"))
    return borough_calendar(borough, start, end).join(counts, ["borough_id", "date_key"], "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)).cast("long")
    )


def rolling_12_month_rate(monthly: DataFrame, population: DataFrame) -> DataFrame:
    """Trailing twelve-month incidents per 1,000 residents per borough and month."""
    w = Window.partitionBy("borough_id").orderBy("date_key")
    rolled = monthly.withColumn("_idx", F.row_number().over(w)).withColumn(
        "trailing_count", F.sum("incidents").over(w.rowsBetween(-11, Window.currentRow))
    ).filter(F.col("_idx") >= 12)
    pop = population.select("year", "borough_id", "population")
    return rolled.withColumn("year", year_of("date_key")).join(pop, ["borough_id", "year"], "left").select(
        "borough", "date_key", F.col("trailing_count").cast("long"),
        (ratio("trailing_count", "population") * 1000).alias("rate"),
    )


def year_over_year_change(categorised: DataFrame, borough: DataFrame, years: Sequence[int]) -> DataFrame:
    """Yearly incidents per borough and category with the change from the year before."""
    counts = categorised.groupBy("borough_id", "type_cat", year_of("crime_date").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents")
    )
    grid = borough.select("borough_id", F.col("borough_name").alias("borough"),
                          F.explode(F.array(*[F.lit(c) for c in CATEGORY_NAMES])).alias("type_cat")).select(
        "*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))
    j = grid.join(counts, ["borough_id", "type_cat", "year"], "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("borough_id", "type_cat").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("incidents").over(w))
    return j.withColumn("previous", prev.cast("long")).select(
        "borough", "type_cat", "year", "incidents", "previous",
        F.try_divide((F.col("incidents") - F.col("previous")).cast("double"), F.when(F.col("previous") != 0, F.col("previous"))).alias("change"),
    )


def location_hotspots(clean_street: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` snapped points with most surviving incidents each year, ties kept."""
    pts = clean_street.filter(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        F.substring("month", 1, 4).cast("int").alias("year"), "longitude", "latitude", "location"
    )
    per_text = pts.groupBy("year", "longitude", "latitude", "location").agg(F.count(F.lit(1)).alias("_n"))
    per_point = per_text.groupBy("year", "longitude", "latitude").agg(
        F.sum("_n").alias("incidents"),
        F.min_by("location", F.struct((-F.col("_n")).alias("n"), F.col("location").alias("l"))).alias("location"),
    )
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc())
    return per_point.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= n).select(
        "year", "longitude", "latitude", "location", F.col("incidents").cast("long"), F.col("rank").cast("int")
    )


def borough_month_anomalies(monthly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Borough-months whose count lies more than ``threshold`` deviations from the mean."""
    w = Window.partitionBy("borough_id")
    s = monthly.withColumn("mean", F.avg("incidents").over(w)).withColumn("sd", F.stddev_samp("incidents").over(w))
    z = (F.col("incidents") - F.col("mean")) / F.col("sd")
    return s.filter(F.col("sd") > 0).withColumn("z", z).filter(F.abs("z") > threshold).select(
        "borough", "date_key", "incidents", "mean", "sd", "z"
    )


def approx_distinct_locations(incidents: DataFrame, borough: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct snapped points per borough-month (HyperLogLog++ sketches)."""
    point = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    est = incidents.groupBy("borough_id", "crime_date").agg(F.approx_count_distinct(point, rsd).alias("points"))
    return est.join(_names(borough), "borough_id").select("borough", "crime_date", F.col("points").cast("long"))


def approx_lag_quantiles(incidents: DataFrame, borough: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of months to outcome per borough."""
    lag = F.col("months_between")
    q = incidents.filter(lag.isNotNull()).groupBy("borough_id").agg(
        F.count(lag).alias("n"), F.percentile_approx(lag, [0.5, 0.9], accuracy).alias("_q")
    )
    return q.join(_names(borough), "borough_id").select(
        "borough", F.col("n").cast("long"), F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def heavy_lsoas(incidents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Areas holding at least ``min_share`` of a year's incidents.

    Counting per (year, area) is exact and bounded by the geography, and partial
    aggregation keeps a hot area to one count per task, so no sketch is needed.
    """
    counts = incidents.groupBy(year_of("crime_date").alias("year"), "lsoa_code").agg(F.count(F.lit(1)).alias("incidents"))
    totals = counts.groupBy("year").agg(F.sum("incidents").alias("_total"))
    return counts.join(totals, "year").filter(F.col("incidents") >= F.lit(min_share) * F.col("_total")).select(
        "year", "lsoa_code", F.col("incidents").cast("long")
    )


def audit_sample(incidents: DataFrame, borough: DataFrame, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """Up to ``per_stratum`` incidents per borough-month, drawn uniformly with a seed.

    Each incident gets a seeded hash as its random key and each stratum keeps its
    smallest keys: the same seed and input give the same sample on any layout.
    """
    key = F.xxhash64(F.lit(seed), F.col("source"), F.col("crime_id"))
    w = Window.partitionBy("borough_id", "crime_date").orderBy(key, F.col("source"), F.col("crime_id"))
    picked = incidents.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") <= per_stratum)
    return picked.join(_names(borough), "borough_id").select("source", "crime_id", "borough", "crime_date", "lsoa_code")


def force_efficiency(categorised: DataFrame) -> DataFrame:
    """Per force and crime year: incidents and the shares drawing a warning or a penalty."""
    from beatwise.operators.marts import action_flags

    warning, penalty = action_flags()
    counts = categorised.groupBy("source", year_of("crime_date").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(warning).alias("_w"), F.count_if(penalty).alias("_p")
    )
    return counts.select(
        "source", "year", F.col("incidents").cast("long"),
        ratio("_w", "incidents").alias("warning_ratio"), ratio("_p", "incidents").alias("penalty_ratio"),
    )


def outcome_transitions(incidents: DataFrame, firsts: DataFrame, finals: DataFrame) -> DataFrame:
    """Incidents per crime year, outcome at publication and latest outcome, with the
    share of that first outcome's incidents reaching each latest outcome."""
    counts = incidents.groupBy(year_of("crime_date").alias("year"), "first_outcome_id", "final_outcome_id").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    labelled = counts.join(firsts.select("first_outcome_id", "first_outcome"), "first_outcome_id").join(
        finals.select("final_outcome_id", "final_outcome"), "final_outcome_id"
    )
    w = Window.partitionBy("year", "first_outcome")
    return labelled.select(
        "year", "first_outcome", "final_outcome", F.col("incidents").cast("long"),
        ratio(F.col("incidents"), F.sum("incidents").over(w)).alias("share"),
    )
