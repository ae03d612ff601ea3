"""Marts built from a loaded warehouse, each written once per warehouse and reused.

The efficiency and trend marts, the forecast and the backtest all start from one
aggregation of the incident facts to borough-month counts.  Writing that table (a few
thousand rows whatever the fact size) means each later query reads it instead of
scanning the fact again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.frames import run_concurrently
from beatwise.operators import categories, forecast, marts
from beatwise.plans.warehouse import Warehouse, WarehouseSettings, open_warehouse
from beatwise.sources.storage import export_with_headers, new_run_folder, publish_view


def type_categories(wh: Warehouse) -> DataFrame:
    """Crime type categories of the warehouse, written once."""
    return wh.cached("cat_crime_type", lambda: categories.crime_category(wh.dict_crime_type))


def first_categories(wh: Warehouse) -> DataFrame:
    """First-outcome categories of the warehouse, written once."""
    return wh.cached("cat_first_outcome", lambda: categories.first_outcome_category(wh.dict_first_outcome))


def final_categories(wh: Warehouse) -> DataFrame:
    """Final-outcome categories of the warehouse, written once."""
    return wh.cached("cat_final_outcome", lambda: categories.final_outcome_category(wh.dict_final_outcome))


def categorised(wh: Warehouse) -> DataFrame:
    """Incident facts with their three categories (not written; read from the fact)."""
    cats = run_concurrently({
        "type": lambda: type_categories(wh), "first": lambda: first_categories(wh), "final": lambda: final_categories(wh),
    })
    return marts.categorised_incidents(wh.incident_facts, cats["type"], cats["first"], cats["final"])


def borough_month_counts(wh: Warehouse) -> DataFrame:
    """Incidents, actions and category counts per borough-month, written once."""
    return wh.cached("mart_counts", lambda: marts.borough_month_counts(categorised(wh)))


def efficiency_mart(wh: Warehouse) -> DataFrame:
    """The written police efficiency mart of a warehouse."""
    return wh.cached(
        "mart_police_efficiency",
        lambda: marts.police_efficiency(borough_month_counts(wh), wh.dim_borough, wh.dim_population, wh.dim_weather),
    )


def trend_mart(wh: Warehouse) -> DataFrame:
    """The written weather trend mart of a warehouse."""
    return wh.cached(
        "mart_weather_trend",
        lambda: marts.weather_trend(borough_month_counts(wh), wh.dim_borough, wh.dim_population, wh.dim_weather),
    )


def climatology(wh: Warehouse) -> DataFrame:
    """The written city-wide climatology of a warehouse."""
    return wh.cached("mart_climatology", lambda: marts.monthly_climatology(trend_mart(wh)))


def period_counts_all(wh: Warehouse) -> DataFrame:
    """Category counts per borough and month (NULL for none), written once."""
    return wh.cached("mart_period_counts", lambda: forecast.period_counts(borough_month_counts(wh), wh.dim_borough))


# Query entry points: each takes the session and the folder of raw extracts.

def police_efficiency_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per borough and month: warning and penalty shares, crimes per 1,000, weather."""
    return efficiency_mart(open_warehouse(spark, raw_dir))


def weather_trend_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per borough and month: crimes per 1,000 residents by category, weather."""
    return trend_mart(open_warehouse(spark, raw_dir))


def category_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per borough and month: counts of the four crime categories."""
    wh = open_warehouse(spark, raw_dir)
    return marts.category_counts(borough_month_counts(wh), wh.dim_borough, wh.dim_population)


def weather_trend_long(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The trend mart as one row per borough, month and category, published as a view."""
    return publish_view(marts.weather_trend_long(trend_mart(open_warehouse(spark, raw_dir))), "weather_trend_long")


def monthly_climatology(spark: SparkSession, raw_dir: str) -> DataFrame:
    """City-wide mean rate and weather per calendar month."""
    return climatology(open_warehouse(spark, raw_dir))


def _seasonal(spark: SparkSession, raw_dir: str, stem: str, wrap: dict | None) -> DataFrame:
    view = marts.seasonal_change(climatology(open_warehouse(spark, raw_dir)), f"{stem}_rate", f"{stem}_diff", wrap)
    return publish_view(view, f"seasonal_{stem}")


def seasonal_asb(spark: SparkSession, raw_dir: str, wrap: dict | None = None) -> DataFrame:
    """Month-on-month relative change of the mean anti-social rate and weather."""
    return _seasonal(spark, raw_dir, "asb", wrap)


def seasonal_theft(spark: SparkSession, raw_dir: str, wrap: dict | None = None) -> DataFrame:
    """Month-on-month relative change of the mean theft rate and weather."""
    return _seasonal(spark, raw_dir, "theft", wrap)


def seasonal_violent(spark: SparkSession, raw_dir: str, wrap: dict | None = None) -> DataFrame:
    """Month-on-month relative change of the mean violent rate and weather."""
    return _seasonal(spark, raw_dir, "violent", wrap)


def seasonal_other(spark: SparkSession, raw_dir: str, wrap: dict | None = None) -> DataFrame:
    """Month-on-month relative change of the mean other-crime rate and weather."""
    return _seasonal(spark, raw_dir, "other", wrap)


def export_marts(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both marts under their display headers and report what was written."""
    wh = open_warehouse(spark, raw_dir)
    out_dir = out_dir or new_run_folder(spark, "export")
    frames = []
    for name, mart, headers in (
        ("police_efficiency", efficiency_mart(wh), marts.EFFICIENCY_HEADERS),
        ("weather_trend", trend_mart(wh), marts.TREND_HEADERS),
    ):
        back = export_with_headers(mart, f"{out_dir}/{name}", headers)
        frames.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart"),
                F.col("row_count").cast("long"),
                F.array(*[F.lit(c) for c in back.columns]).alias("headers"),
            )
        )
    return frames[0].unionByName(frames[1])


def _forecast_rows(wh: Warehouse, base: int, target: int, k: float) -> DataFrame:
    return forecast.rate_forecast(forecast.month_pairs(trend_mart(wh), base, target), k)


def weather_rate_forecast(spark: SparkSession, raw_dir: str, base: int = forecast.DEFAULT_BASE,
                          target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Base-month rates per borough scaled by the weather change to the target month."""
    wh = open_warehouse(spark, raw_dir)
    rows = wh.cached(f"forecast_rates_{base}_{target}_{k}", lambda: _forecast_rows(wh, base, target, k))
    return rows.drop("base_key", "target_key")


def _changes(wh: Warehouse, base: int, target: int, k: float) -> DataFrame:
    return wh.cached(
        f"forecast_changes_{base}_{target}_{k}",
        lambda: forecast.count_change(_forecast_rows(wh, base, target, k), wh.dim_borough, wh.dim_population),
    )


def crime_count_forecast(spark: SparkSession, raw_dir: str, base: int = forecast.DEFAULT_BASE,
                         target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Forecast rate changes as count changes with the base year's population."""
    return _changes(open_warehouse(spark, raw_dir), base, target, k).drop("base_key", "target_key")


def forecast_change_extrema(spark: SparkSession, raw_dir: str, base: int = forecast.DEFAULT_BASE,
                            target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Largest and smallest forecast count change, published as a view."""
    changes = _changes(open_warehouse(spark, raw_dir), base, target, k)
    return publish_view(forecast.change_extrema(changes), "forecast_change_extrema")


def period_counts(spark: SparkSession, raw_dir: str, date_key: int = forecast.DEFAULT_TARGET) -> DataFrame:
    """Actual incidents per borough and category in one month."""
    pc = period_counts_all(open_warehouse(spark, raw_dir))
    return pc.filter(F.col("date_key") == date_key).drop("date_key")


def _backtest(wh: Warehouse, base: int, target: int, k: float) -> DataFrame:
    return forecast.backtest(_changes(wh, base, target, k), period_counts_all(wh))


def forecast_backtest(spark: SparkSession, raw_dir: str, base: int = forecast.DEFAULT_BASE,
                      target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Forecast against actual target-month counts per borough and category."""
    bt = _backtest(open_warehouse(spark, raw_dir), base, target, k)
    return bt.select("borough", "cat", F.col("base_count").cast("long"), F.col("forecast_count").cast("double"),
                     F.col("actual_count").cast("long"), "error_pct")


def borough_inaccuracy(spark: SparkSession, raw_dir: str, as_written: bool = False, base: int = forecast.DEFAULT_BASE,
                       target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Per borough, the signed mean forecast error (or the published formula)."""
    bt = _backtest(open_warehouse(spark, raw_dir), base, target, k)
    return forecast.inaccuracy(bt, as_written).select("borough", "inaccuracy")


def overall_inaccuracy(spark: SparkSession, raw_dir: str, as_written: bool = False, base: int = forecast.DEFAULT_BASE,
                       target: int = forecast.DEFAULT_TARGET, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Mean of the per-borough inaccuracies."""
    return forecast.overall_inaccuracy(borough_inaccuracy(spark, raw_dir, as_written, base, target, k))


def backtest_all_months(spark: SparkSession, raw_dir: str, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Forecast and backtest for every consecutive month pair, per borough."""
    wh = open_warehouse(spark, raw_dir)
    pairs = forecast.month_pairs(trend_mart(wh))
    changes = forecast.count_change(forecast.rate_forecast(pairs, k), wh.dim_borough, wh.dim_population)
    bt = forecast.backtest(changes, period_counts_all(wh))
    return forecast.inaccuracy(bt).select("borough", "base_key", "target_key", "inaccuracy")


def multi_step_forecast(spark: SparkSession, raw_dir: str, base: int = forecast.DEFAULT_BASE, horizon: int = 6,
                        k: float = forecast.DEFAULT_K) -> DataFrame:
    """Rates chained month by month from a base month over a horizon."""
    return forecast.multi_step(trend_mart(open_warehouse(spark, raw_dir)), base, horizon, k)


def fit_weather_coefficient(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Least-squares forecast coefficient over all consecutive borough-month pairs."""
    return forecast.fit_coefficient(trend_mart(open_warehouse(spark, raw_dir)))


def forecast_skill(spark: SparkSession, raw_dir: str, k: float = forecast.DEFAULT_K) -> DataFrame:
    """Per borough, mean absolute backtest error over all month pairs with the fixed
    coefficient and with the coefficient fitted by least squares."""
    fitted = fit_weather_coefficient(spark, raw_dir).first()["k"]
    fixed = backtest_all_months(spark, raw_dir, k).select("borough", "base_key", F.col("inaccuracy").alias("_fixed"))
    frames = [fixed]
    if fitted is not None:
        frames.append(backtest_all_months(spark, raw_dir, float(fitted)).select(
            "borough", "base_key", F.col("inaccuracy").alias("_fitted")))
        both = fixed.join(frames[1], ["borough", "base_key"], "full")
    else:
        both = fixed.withColumn("_fitted", F.lit(None).cast("double"))
    return both.groupBy("borough").agg(
        F.count("_fixed").alias("pairs"),
        F.avg(F.abs("_fixed")).alias("mean_abs_error_fixed"),
        F.avg(F.abs("_fitted")).alias("mean_abs_error_fitted"),
    ).withColumn("k_fitted", F.lit(fitted).cast("double"))


def mart_revisions(spark: SparkSession, raw_dir: str, t0: str = "2016-07-01T00:00:00", t1: str | None = None) -> DataFrame:
    """Efficiency figures that changed between two publication times; by default up to the last one."""
    def counts(until: str | None) -> DataFrame:
        wh = open_warehouse(spark, raw_dir, WarehouseSettings(published_until=until))
        return marts.efficiency_counts(borough_month_counts(wh), wh.dim_borough, wh.dim_population, wh.dim_weather)

    return marts.revisions(counts(t0), counts(t1))


def forecast_next_year(spark: SparkSession, raw_dir: str, last_month: int = 201612) -> DataFrame:
    """Monthly incidents of the coming year per borough and category, from past counts alone."""
    wh = open_warehouse(spark, raw_dir)
    stems = F.explode(F.array(*[F.struct(F.lit(cat).alias("type_cat"), F.lit(f"{stem}_count").alias("of")) for cat, stem in marts.CATEGORY_COLUMNS]))
    months = wh.dim_date.filter(F.col("date_key") <= last_month).select("date_key")
    cells = wh.dim_borough.select("borough_id", F.col("borough_name").alias("borough")).join(F.broadcast(months)).select("*", stems.alias("c")).select("borough_id", "borough", "date_key", "c.*")
    stems = [f"{stem}_count" for _, stem in marts.CATEGORY_COLUMNS]
    counts = borough_month_counts(wh).select("borough_id", F.col("crime_date").alias("date_key"), *stems).unpivot(
        ["borough_id", "date_key"], stems, "of", "incidents"
    )
    history = cells.join(counts, ["borough_id", "date_key", "of"], "left").fillna(0, "incidents")
    return forecast.seasonal_forecast(history, last_month)
