"""Laws the results must keep on the real tables."""

import pytest
from pyspark.sql import functions as F

from beatwise.operators import analysis
from beatwise.plans import analysis as queries
from beatwise.plans import marts, pipeline
from beatwise.plans.warehouse import open_warehouse
from conftest import data_dir

RAW = "sf0.01"


def test_cleaning_does_not_depend_on_partitioning(spark):
    from beatwise.operators import cleaning
    from beatwise.sources.raw import RawTables
    from beatwise.sources.staging import stage_street

    staged, _ = stage_street(RawTables(spark, data_dir(RAW)).street_crimes)
    a = cleaning.clean_street_incidents(staged.repartition(1))
    b = cleaning.clean_street_incidents(staged.repartition(13, "month"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ratios_and_rates_add_up(spark):
    raw = data_dir(RAW)
    eff = marts.police_efficiency_mart(spark, raw)
    assert eff.filter(F.col("warning_ratio") + F.col("penalty_ratio") > 1 + 1e-12).count() == 0
    trend = marts.weather_trend_mart(spark, raw)
    j = eff.join(trend, ["borough", "year", "month"])
    assert j.count() == eff.count()
    total = F.col("theft_rate") + F.col("violent_rate") + F.col("asb_rate") + F.col("other_rate")
    assert j.filter(F.abs(total - F.col("crimes_per_1000")) > 1e-9).count() == 0
    counts = marts.category_counts(spark, raw)
    parts = F.col("theft_count") + F.col("violent_count") + F.col("asb_count") + F.col("other_count")
    assert counts.filter(parts != F.col("total_count")).count() == 0


def test_warehouse_counts_are_consistent(spark):
    raw = data_dir(RAW)
    r = pipeline.reconcile_fact(spark, raw).collect()[0]
    unmapped = pipeline.unmapped_locations(spark, raw).join(open_warehouse(spark, raw).dim_crime, ["source", "crime_id"], "left_semi").count()
    assert r["fact_only"] == 0 and r["fact_rows"] + unmapped == r["dim_rows"]
    assert pipeline.check_foreign_keys(spark, raw).filter(~F.col("relation").isin("fact_crime.weather_id", "fact_crime.pop_id")).count() == 0


def test_shares_sum_to_one(spark):
    raw = data_dir(RAW)
    share = queries.crime_type_share(spark, raw).groupBy("borough", "year").agg(F.sum("share").alias("s"))
    assert share.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    matrix = queries.outcome_category_matrix(spark, raw).groupBy("borough", "year").agg(F.sum("incidents").alias("n"))
    yearly = open_warehouse(spark, raw).incident_facts.groupBy("borough_id", (F.col("crime_date") / 100).cast("int").alias("year")).count()
    assert matrix.agg(F.sum("n")).first()[0] == yearly.agg(F.sum("count")).first()[0]


def test_no_python_functions_in_plans(spark):
    raw = data_dir(RAW)
    for df in (marts.police_efficiency_mart(spark, raw), queries.predict_final_outcome(spark, raw),
               queries.outcome_lag_summary(spark, raw), pipeline.clean_street_incidents(spark, raw)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_approximations_stay_within_bounds(spark):
    raw = data_dir("sf0.1")
    wh = open_warehouse(spark, raw)
    est = queries.approx_distinct_locations(spark, raw)
    point = F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), F.struct("longitude", "latitude"))
    exact = wh.incident_facts.groupBy("borough_id", "crime_date").agg(F.count_distinct(point).alias("exact")).join(
        wh.dim_borough.select("borough_id", F.col("borough_name").alias("borough")), "borough_id")
    j = est.join(exact, ["borough", "crime_date"])
    assert j.count() == est.count()
    err = F.abs(F.col("points") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    stats = j.agg(F.max(err).alias("worst"), F.avg(err).alias("mean")).first()
    assert stats["worst"] <= 0.10 and stats["mean"] <= 0.03

    q = queries.approx_lag_quantiles(spark, raw).collect()
    lags = wh.incident_facts.filter(F.col("months_between").isNotNull()).join(
        wh.dim_borough.select("borough_id", F.col("borough_name").alias("borough")), "borough_id")
    for row in q[:5]:
        values = sorted(r[0] for r in lags.filter(F.col("borough") == row["borough"]).select("months_between").collect())
        n = len(values)
        for qq, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = sum(1 for x in values if x <= v)
            above = sum(1 for x in values if x >= v)
            assert below >= int((qq - 0.01) * n) and above >= int((1 - qq - 0.01) * n)


def test_heavy_areas_are_complete(spark):
    raw = data_dir("sf0.1")
    got = {(r["year"], r["lsoa_code"]) for r in queries.approx_top_lsoas(spark, raw).collect()}
    facts = open_warehouse(spark, raw).incident_facts.withColumn("year", (F.col("crime_date") / 100).cast("int"))
    counts = facts.groupBy("year", "lsoa_code").count()
    totals = facts.groupBy("year").agg(F.count(F.lit(1)).alias("t"))
    j = counts.join(totals, "year")
    must = {(r["year"], r["lsoa_code"]) for r in j.filter(F.col("count") >= 0.01 * F.col("t")).collect()}
    never = {(r["year"], r["lsoa_code"]) for r in j.filter(F.col("count") < 0.005 * F.col("t")).collect()}
    assert must <= got and not (got & never)


def test_prediction_is_not_worse_than_type_majority(spark):
    r = queries.outcome_model_holdout(spark, data_dir("sf0.1")).collect()[0]
    assert r["scored"] > 0 and r["accuracy"] >= r["baseline_accuracy"]
    pred = queries.predict_final_outcome(spark, data_dir(RAW))
    assert pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert {r[0] for r in pred.select("final_cat").distinct().collect()} <= {"No Consequence", "Penalty Issued", "Warning"}


def test_hotspot_clusters_match_connected_components(spark):
    # Points made up for the test: two touching dense cells, one far dense cell, sparse noise.
    pts = [(2016, 0.0012, 0.0012)] * 30 + [(2016, 0.0061, 0.0013)] * 30 + [(2016, 0.5, 0.5)] * 30
    pts += [(2016, 0.1 + i * 0.01, 0.2) for i in range(20)]
    from beatwise.operators.clustering import hotspot_clusters

    df = spark.createDataFrame(pts, "year int, longitude double, latitude double")
    got = sorted((r["cells"], r["incidents"]) for r in hotspot_clusters(df, 0.005, 3.0).collect())
    assert got == [(1, 30), (2, 60)]


def test_long_cluster_chain_is_one_cluster(spark):
    # Points made up for the test: a diagonal chain of 40 dense cells and a far cell.
    pts = [(2016, 0.0025 + 0.005 * i, 0.0025 + 0.005 * i) for i in range(40) for _ in range(10)]
    pts += [(2016, 3.0, 3.0)] * 10 + [(2016, 9.0 + 0.01 * i, 9.0) for i in range(400)]
    from beatwise.operators.clustering import hotspot_clusters

    df = spark.createDataFrame(pts, "year int, longitude double, latitude double")
    got = sorted((r["cells"], r["incidents"]) for r in hotspot_clusters(df, 0.005, 3.0).collect())
    assert got == [(1, 10), (40, 400)]


@pytest.mark.parametrize("n", [1, 3])
def test_top_lsoas_keep_ties(spark, n):
    rows = [("A", "x", 1, 201601, "L1")] * 3 + [("A", "y", 1, 201601, "L2")] * 3 + [("A", "z", 1, 201601, "L3")]
    inc = spark.createDataFrame(rows, "source string, crime_id string, borough_id short, crime_date int, lsoa_code string")
    borough = spark.createDataFrame([(1, "Alpha", 1)], "borough_id short, borough_name string, grid_id long")
    got = analysis.top_lsoas_per_borough(inc, borough, n).collect()
    assert len(got) == (2 if n == 1 else 3) and all(r["rank"] <= n for r in got)


def test_dedup_trims_each_key_before_the_shuffle(spark):
    from beatwise.operators import cleaning
    from beatwise.sources.raw import RawTables
    from beatwise.sources.staging import stage_outcomes, stage_street

    raw = RawTables(spark, data_dir(RAW))
    staged, _ = stage_street(raw.street_crimes)
    for df in (cleaning.clean_street_incidents(staged), cleaning.clean_outcomes(stage_outcomes(raw.crime_outcomes))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_id_keeps_one_survivor(spark):
    from beatwise.operators import cleaning
    from beatwise.sources.raw import RawTables
    from beatwise.sources.staging import stage_street

    street = RawTables(spark, data_dir("sf0.001")).street_crimes
    hot = street.filter(F.col("crime_id").isNotNull()).limit(1)
    # Made-up skew for the test: one id repeated across a third of a larger feed.
    n = street.count() // 2
    copies = hot.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn(
        "published", F.expr("published + make_interval(0, 0, 0, 0, 0, 0, _k)")
    ).drop("_k")
    staged, _ = stage_street(street.unionByName(copies))
    out = cleaning.clean_street_incidents(staged)
    hot_id = hot.first()["crime_id"]
    rows = out.filter(F.col("crime_id") == hot_id).collect()
    assert len(rows) == 1
    latest = copies.agg(F.max("published")).first()[0]
    assert rows[0]["published"] == latest


def test_forecast_skill_compares_both_coefficients(spark):
    raw = data_dir(RAW)
    skill = marts.forecast_skill(spark, raw)
    rows = skill.collect()
    assert rows and all(r["pairs"] >= 0 for r in rows)
    per_pair = marts.backtest_all_months(spark, raw).filter(F.col("inaccuracy").isNotNull()).count()
    assert sum(r["pairs"] for r in rows) == per_pair
    assert skill.filter((F.col("mean_abs_error_fixed") < 0) | (F.col("mean_abs_error_fitted") < 0)).count() == 0
