"""Query entry points for analyses over a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.operators import analysis, marts, proximity
from beatwise.plans.marts import borough_month_counts, categorised, trend_mart
from beatwise.plans.pipeline import load_dim_crime
from beatwise.plans.warehouse import open_warehouse


def outcome_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per incident: crime month, outcome month and the months between."""
    return analysis.outcome_lag(load_dim_crime(spark, raw_dir))


def outcome_lag_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months to final outcome per borough, year and crime category."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.outcome_lag_summary(categorised(wh), wh.dim_borough)


def outcome_category_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents per borough, year, first-outcome and final-outcome category."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.outcome_category_matrix(categorised(wh), wh.dim_borough)


def unresolved_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of incidents per borough-month whose latest outcome is absent or pending."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.unresolved_share(wh.incident_facts, wh.dict_final_outcome, wh.dim_borough)


def efficiency_league_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Boroughs ranked each year by warning-or-penalty share and by crimes per 1,000."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.efficiency_league_table(borough_month_counts(wh), wh.dim_borough, wh.dim_population, wh.dim_weather)


def weather_rate_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation of each category rate with each weather measure."""
    return analysis.weather_rate_correlation(trend_mart(open_warehouse(spark, raw_dir)))


def weather_rate_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category, rate on the weather with one intercept per borough."""
    return analysis.weather_rate_regression(trend_mart(open_warehouse(spark, raw_dir)))


def lsoa_monthly_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents per census area, month and category."""
    return analysis.lsoa_monthly_counts(categorised(open_warehouse(spark, raw_dir)))


def top_lsoas_per_borough(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The areas with most incidents per borough and year, ties kept."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.top_lsoas_per_borough(wh.incident_facts, wh.dim_borough, n)


def crime_type_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each crime type in each borough's yearly incidents."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.crime_type_share(wh.incident_facts, wh.dict_crime_type, wh.dim_borough)


def _monthly(wh) -> DataFrame:
    s = wh.settings
    return analysis.monthly_incidents(wh.incident_facts, wh.dim_borough, s.calendar_start, s.calendar_end)


def rolling_12_month_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing twelve-month incidents per 1,000 residents."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.rolling_12_month_rate(_monthly(wh), wh.dim_population)


def year_over_year_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly incidents per borough and category with the change from the year before."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.year_over_year_change(categorised(wh), wh.dim_borough, wh.settings.population_years)


def location_hotspots(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """The snapped points with most incidents each year, ties kept."""
    return analysis.location_hotspots(open_warehouse(spark, raw_dir).clean_street, n)


def borough_month_anomalies(spark: SparkSession, raw_dir: str, threshold: float = 3.0) -> DataFrame:
    """Borough-months far from the borough's usual monthly count."""
    return analysis.borough_month_anomalies(_monthly(open_warehouse(spark, raw_dir)), threshold)


def approx_distinct_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct snapped points per borough-month."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.approx_distinct_locations(wh.incident_facts, wh.dim_borough)


def approx_lag_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of months to outcome per borough."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.approx_lag_quantiles(wh.incident_facts, wh.dim_borough)


def approx_top_lsoas(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Areas holding at least a given share of a year's incidents."""
    return analysis.heavy_lsoas(open_warehouse(spark, raw_dir).incident_facts, min_share)


def audit_sample(spark: SparkSession, raw_dir: str, per_stratum: int = 10, seed: int = 0) -> DataFrame:
    """A seeded stratified sample of incidents per borough-month."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.audit_sample(wh.incident_facts, wh.dim_borough, per_stratum, seed)




def _outcome_rows(wh) -> DataFrame:
    from pyspark.sql import functions as F

    from beatwise.operators import prediction
    from beatwise.plans.marts import final_categories

    finals = final_categories(wh).select("final_outcome_id", "final_cat", F.lower(F.trim("final_outcome")).alias("_final"))
    rows = prediction.outcome_features(wh.incident_facts).join(finals, "final_outcome_id", "left")
    return rows.withColumn("_unresolved", prediction.is_unresolved("_final", "final_outcome_id"))


def _written_models(wh, prefix: str, models: list[DataFrame]) -> list[DataFrame]:
    """Write each level's model (at most one row per feature cell) and read it back, so
    the planner knows its true size and broadcasts it to the scored incidents."""
    return [wh.cached(f"{prefix}_{i}", lambda m=m: m) for i, m in enumerate(models)]


def predict_final_outcome(spark: SparkSession, raw_dir: str, min_support: int = 30) -> DataFrame:
    """Predicted final category, with its probability, of every unresolved incident."""
    from pyspark.sql import functions as F

    from beatwise.operators import prediction

    wh = open_warehouse(spark, raw_dir)
    rows = _outcome_rows(wh)
    train = rows.filter(~F.col("_unresolved") & F.col("final_cat").isNotNull())
    models = _written_models(wh, "outcome_model", prediction.fit_outcome_model(train))
    scored = prediction.predict_outcome(models, rows.filter(F.col("_unresolved")), min_support=min_support)
    return scored.select("source", "crime_id", F.col("pred_cat").alias("final_cat"), "probability")


def outcome_model_holdout(spark: SparkSession, raw_dir: str, split_key: int = 201601, min_support: int = 30) -> DataFrame:
    """Held-out accuracy: train before ``split_key``, score resolved incidents from it on.

    Reports the model's accuracy beside the baseline that predicts each crime type's
    most frequent category.
    """
    from pyspark.sql import functions as F

    from beatwise.operators import prediction

    wh = open_warehouse(spark, raw_dir)
    rows = _outcome_rows(wh)
    resolved = rows.filter(~F.col("_unresolved") & F.col("final_cat").isNotNull())
    train = resolved.filter(F.col("crime_date") < split_key)
    test = resolved.filter(F.col("crime_date") >= split_key)
    models = _written_models(wh, f"holdout_model_{split_key}", prediction.fit_outcome_model(train))
    model = prediction.predict_outcome(models, test, min_support=min_support)
    base_levels = (("crime_type_id",), ())
    base_models = _written_models(wh, f"holdout_baseline_{split_key}", prediction.fit_outcome_model(train, levels=base_levels))
    base = prediction.predict_outcome(base_models, test, min_support=1, levels=base_levels)
    m = model.agg(F.avg((F.col("pred_cat") == F.col("final_cat")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("scored"))
    b = base.agg(F.avg((F.col("pred_cat") == F.col("final_cat")).cast("double")).alias("baseline_accuracy"))
    return m.unionByName(b, allowMissingColumns=True).agg(
        F.max("accuracy").alias("accuracy"), F.max("baseline_accuracy").alias("baseline_accuracy"), F.max("scored").alias("scored")
    )


def hotspot_clusters(spark: SparkSession, raw_dir: str, cell_deg: float = 0.005, density_factor: float = 3.0) -> DataFrame:
    """Clusters of dense incident cells per year, from the surviving street rows."""
    from pyspark.sql import functions as F

    from beatwise.operators import clustering

    points = open_warehouse(spark, raw_dir).clean_street.select(
        F.substring("month", 1, 4).cast("int").alias("year"), "longitude", "latitude"
    )
    return clustering.hotspot_clusters(points, cell_deg, density_factor)


def force_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per force and year: incidents and warning and penalty shares."""
    return analysis.force_efficiency(categorised(open_warehouse(spark, raw_dir)))


def outcome_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How incidents move from their outcome at publication to their latest outcome."""
    wh = open_warehouse(spark, raw_dir)
    return analysis.outcome_transitions(wh.incident_facts, wh.dict_first_outcome, wh.dict_final_outcome)


def mix_adjusted_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Warnings and penalties per borough and year against what its mix of crime types would give."""
    wh = open_warehouse(spark, raw_dir)
    return marts.mix_adjusted(categorised(wh), wh.dim_borough)


def near_repeats(spark: SparkSession, raw_dir: str, crime_type: str = "break-in") -> DataFrame:
    """Whether incidents of a type are followed by others close by and soon after more often than by chance."""
    wh = open_warehouse(spark, raw_dir)
    return proximity.near_repeats(proximity.located_incidents(wh.clean_street, wh.shared_ids, crime_type))
