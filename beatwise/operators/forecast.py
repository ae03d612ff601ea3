"""Weather-driven forecast of borough crime rates and its backtest.

A borough's next-month rates are its base-month rates times
``1 + k * (temp change + rain change + sun change) / 3``, where each change is the
relative change of the observed weather from the base to the target month.  The same
functions serve one chosen pair of months and every consecutive pair at once: pairs
are rows, so backtesting all months is one set of joins, not a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions import digits_key, month_of, ratio, year_of
from beatwise.operators.marts import CATEGORY_COLUMNS

DEFAULT_K = 0.7530688
DEFAULT_BASE = 201606
DEFAULT_TARGET = 201607

RATES = [f"{stem}_rate" for _, stem in CATEGORY_COLUMNS]
STEMS = [stem for _, stem in CATEGORY_COLUMNS]


def next_month_key(key) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k % 100 == 12, (F.floor(k / 100) + 1) * 100 + 1).otherwise(k + 1).cast("int")


def with_date_key(trend: DataFrame) -> DataFrame:
    return trend.withColumn("date_key", (F.col("year") * 100 + F.col("month")).cast("int"))


def relative_change(base, target) -> F.Column:
    """(target - base) / base, NULL when the base is 0 or either side is NULL."""
    b, t = F.col(base), F.col(target)
    return F.try_divide(t - b, F.when(b != 0, b))


def month_pairs(trend: DataFrame, base_key: int | None = None, target_key: int | None = None) -> DataFrame:
    """Each borough's base-month mart row beside its target-month row.

    With both keys, one pair per borough; with neither, every consecutive pair.
    """
    t = with_date_key(trend)
    base = t.select(
        "borough",
        F.col("date_key").alias("base_key"),
        F.col("year"),
        F.col("month"),
        *[F.col(r).alias(f"last_{s}") for r, s in zip(RATES, STEMS)],
        *[F.col(m).alias(f"b_{m}") for m in ("temp", "rainfall", "sun_hours")],
    )
    target = t.select(
        "borough",
        F.col("date_key").alias("target_key"),
        *[F.col(r).alias(f"next_{s}") for r, s in zip(RATES, STEMS)],
        *[F.col(m).alias(f"t_{m}") for m in ("temp", "rainfall", "sun_hours")],
    )
    if base_key is not None:
        base = base.filter(F.col("base_key") == base_key)
        target = target.filter(F.col("target_key") == target_key)
        return base.join(target, "borough")
    base = base.withColumn("target_key", next_month_key("base_key"))
    return base.join(target, ["borough", "target_key"])


def weather_multiplier(k: float) -> F.Column:
    """The forecast multiplier of a month pair; NULL when any weather change is NULL."""
    changes = [relative_change(f"b_{m}", f"t_{m}") for m in ("temp", "rainfall", "sun_hours")]
    return F.lit(1.0) + F.lit(k) * (changes[0] + changes[1] + changes[2]) / 3


def mean_weather_change() -> F.Column:
    changes = [relative_change(f"b_{m}", f"t_{m}") for m in ("temp", "rainfall", "sun_hours")]
    return (changes[0] + changes[1] + changes[2]) / 3


def rate_forecast(pairs: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Base-month rates and the rates scaled by the weather multiplier."""
    m = weather_multiplier(k)
    return pairs.select(
        "borough", "base_key", "target_key", "year", "month",
        *[F.col(f"last_{s}") for s in STEMS],
        *[(F.col(f"last_{s}") * m).alias(f"new_{s}") for s in STEMS],
    )


def count_change(forecast: DataFrame, borough: DataFrame, population: DataFrame) -> DataFrame:
    """Rate changes turned into count changes with the base year's population."""
    pop = population.select("pop_id", "population")
    names = borough.select(F.col("borough_name").alias("borough"), "borough_id")
    j = forecast.join(names, "borough").withColumn(
        "pop_id", digits_key("year", "borough_id", "int")
    ).join(pop, "pop_id")
    return j.select(
        "borough", "base_key", "target_key",
        *[((F.col(f"new_{s}") - F.col(f"last_{s}")) * F.col("population") / 1000).alias(f"{s}_change") for s in STEMS],
    )


def change_extrema(changes: DataFrame) -> DataFrame:
    """The largest and smallest non-NULL count change over boroughs and categories."""
    cols = [f"{s}_change" for s in STEMS]
    long = changes.select(*cols).unpivot([], cols, "cat", "change")
    return long.agg(F.max("change").alias("max_change"), F.min("change").alias("min_change"))


def period_counts(counts: DataFrame, borough: DataFrame) -> DataFrame:
    """Incidents per borough-month and category; NULL where a category has none."""
    names = borough.select("borough_id", F.col("borough_name").alias("borough"))
    return counts.join(names, "borough_id").groupBy("borough", "crime_date").agg(
        *[F.sum(f"{stem}_count").alias(f"_{stem}") for stem in STEMS]
    ).select(
        "borough",
        F.col("crime_date").alias("date_key"),
        *[F.when(F.col(f"_{stem}") > 0, F.col(f"_{stem}")).cast("long").alias(name.lower()) for name, stem in CATEGORY_COLUMNS],
    )


def backtest(changes: DataFrame, periods: DataFrame) -> DataFrame:
    """Forecast against actual counts per borough, month pair and category."""
    cat_cols = [name.lower() for name, _ in CATEGORY_COLUMNS]
    base = periods.select("borough", F.col("date_key").alias("base_key"), *[F.col(c).alias(f"base_{c}") for c in cat_cols])
    actual = periods.select("borough", F.col("date_key").alias("target_key"), *[F.col(c).alias(f"act_{c}") for c in cat_cols])
    j = changes.join(base, ["borough", "base_key"]).join(actual, ["borough", "target_key"])
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(name).alias("cat"),
                F.col(f"base_{name.lower()}").alias("base_count"),
                (F.col(f"base_{name.lower()}") + F.col(f"{stem}_change")).alias("forecast_count"),
                F.col(f"act_{name.lower()}").alias("actual_count"),
            )
            for name, stem in CATEGORY_COLUMNS
        ])
    )
    e = j.select("borough", "base_key", "target_key", rows.alias("r")).select("borough", "base_key", "target_key", "r.*")
    err = F.try_divide(100 * (F.col("forecast_count") - F.col("actual_count")), F.when(F.col("actual_count") != 0, F.col("actual_count")).cast("double"))
    return e.withColumn("error_pct", err)


def inaccuracy(backtested: DataFrame, as_written: bool = False) -> DataFrame:
    """Signed mean error of the four categories per borough and month pair.

    ``as_written`` gives ``(theft + antisocial + violent + theft) / 4`` instead, the
    published formula that counts theft twice.  Any NULL term gives NULL.
    """
    e = {name: F.max(F.when(F.col("cat") == name, F.col("error_pct"))) for name, _ in CATEGORY_COLUMNS}
    grouped = backtested.groupBy("borough", "base_key", "target_key").agg(
        *[v.alias(f"_{k}") for k, v in e.items()]
    )
    t, v, a, o = (F.col(f"_{n}") for n, _ in CATEGORY_COLUMNS)
    value = (t + a + v + t) / 4 if as_written else (t + v + a + o) / 4
    return grouped.select("borough", "base_key", "target_key", value.alias("inaccuracy"))


def overall_inaccuracy(per_borough: DataFrame) -> DataFrame:
    """Mean of the non-NULL per-borough inaccuracies and how many were used."""
    return per_borough.agg(
        F.avg("inaccuracy").alias("mean_inaccuracy"), F.count("inaccuracy").alias("boroughs")
    )


def multi_step(trend: DataFrame, base_key: int, horizon: int = 6, k: float = DEFAULT_K) -> DataFrame:
    """Chain the weather multiplier month by month from a base month.

    Step ``s`` rates are step ``s - 1`` rates times the multiplier from month ``s - 1``
    to month ``s``.  A borough is followed only while it has mart rows for every month
    up to the step; a NULL multiplier makes every later step NULL.
    """
    t = with_date_key(trend)
    steps = t.select(
        "borough", "date_key", *RATES, "temp", "rainfall", "sun_hours",
    ).withColumn(
        "step",
        ((F.floor(F.col("date_key") / 100) * 12 + F.col("date_key") % 100)
         - (base_key // 100 * 12 + base_key % 100)).cast("int"),
    ).filter((F.col("step") >= 0) & (F.col("step") <= horizon))
    w = Window.partitionBy("borough").orderBy("step")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for m in ("temp", "rainfall", "sun_hours"):
        steps = steps.withColumn(f"b_{m}", F.lag(m).over(w)).withColumn(f"t_{m}", F.col(m))
    steps = steps.withColumn(
        "_mult", F.when(F.col("step") == 0, F.lit(1.0)).otherwise(weather_multiplier(k))
    ).withColumn("_present", F.count(F.lit(1)).over(upto))
    product = F.aggregate(F.collect_list(F.coalesce(F.col("_mult").cast("double"), F.lit(float("nan")))).over(upto), F.lit(1.0), lambda acc, x: acc * x)
    steps = steps.withColumn("_factor", product)
    base_rates = [F.first(F.when(F.col("step") == 0, F.col(r)), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(f"_base_{r}") for r in RATES]
    steps = steps.select("*", *base_rates)
    factor = F.when(F.isnan("_factor"), F.lit(None)).otherwise(F.col("_factor"))
    return steps.filter((F.col("step") >= 1) & (F.col("_present") == F.col("step") + 1)).select(
        "borough",
        "step",
        "date_key",
        *[(F.col(f"_base_{r}") * factor).alias(r) for r in RATES],
    )


def fit_coefficient(trend: DataFrame) -> DataFrame:
    """Least-squares ``k`` over every borough, consecutive month pair and category.

    Minimises the sum of ``(r * (1 + k * w) - y) ** 2`` with ``r`` the base rate, ``y``
    the next rate and ``w`` the mean weather change; one aggregation pass.
    """
    pairs = month_pairs(trend).withColumn("_w", mean_weather_change())
    terms = pairs.select(
        F.explode(F.array(*[F.struct(F.col(f"last_{s}").alias("r"), F.col(f"next_{s}").alias("y")) for s in STEMS])).alias("t"),
        "_w",
    ).select(F.col("t.r").alias("r"), F.col("t.y").alias("y"), F.col("_w").alias("w"))
    terms = terms.filter(F.col("r").isNotNull() & F.col("y").isNotNull() & F.col("w").isNotNull())
    a = F.col("r") * F.col("w")
    e = F.col("r") - F.col("y")
    sums = terms.agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum(a * a).alias("saa"),
        F.sum(a * e).alias("sae"),
        F.sum(e * e).alias("see"),
    )
    k = F.try_divide(-F.col("sae"), F.when(F.col("saa") != 0, F.col("saa")))
    rss = F.col("see") + 2 * F.col("k") * F.col("sae") + F.col("k") * F.col("k") * F.col("saa")
    return sums.withColumn("k", k).select(
        "k",
        F.col("terms").cast("long").alias("terms"),
        F.sqrt(F.greatest(rss, F.lit(0.0)) / F.col("terms")).alias("rmse"),
    )


def seasonal_forecast(history: DataFrame, last_month: int) -> DataFrame:
    """Expected incidents of each borough and category in the twelve months after ``last_month``.

    ``history`` holds a count for every ``borough``, ``type_cat`` and ``date_key`` up to that month.  A
    borough's level is its monthly mean over the last twelve months.  The season is the whole city's:
    how a category's incidents of a calendar month compare with its monthly mean, over all
    complete years of the history.  Counts alone are used, and noise of single boroughs and
    months averages out.
    """
    index = year_of("date_key") * 12 + month_of("date_key") - 1
    last = last_month // 100 * 12 + last_month % 100 - 1
    aged = history.withColumn("_age", F.lit(last) - index).withColumn("_month", index % 12)
    level = aged.groupBy("borough", "type_cat").agg(F.coalesce(F.avg(F.when(F.col("_age") < 12, F.col("incidents"))), F.lit(0.0)).alias("level"))
    years = aged.agg(F.floor((F.max("_age") + 1) / 12).alias("_years"))
    complete = aged.join(F.broadcast(years)).filter(F.col("_age") < 12 * F.col("_years"))
    monthly = complete.groupBy("type_cat", "_month").agg(F.sum("incidents").alias("n"))
    mean = monthly.groupBy("type_cat").agg(F.avg("n").alias("mean"))
    season = monthly.join(mean, "type_cat").select("type_cat", "_month", ratio("n", "mean").alias("season"))
    ahead = level.withColumn("_at", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12)))).withColumn("_month", F.col("_at") % 12)
    key = F.floor(F.col("_at") / 12) * 100 + F.col("_month") + 1
    return ahead.join(season, ["type_cat", "_month"], "left").select(
        "borough", "type_cat", key.cast("int").alias("date_key"), (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast")
    )
