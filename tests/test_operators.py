"""Operators on small hand-built inputs whose answers are worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from beatwise.operators import analysis, cleaning, dimensions, forecast, loading, marts, quality
from beatwise.operators.categories import crime_category
from beatwise.sources.staging import stage_outcomes, stage_street

TS = dt.datetime(2016, 3, 1, 12, 0, 0)
STREET = (
    "crime_id string, month string, reported_by string, falls_within string, longitude double, latitude double, "
    "location string, lsoa_code string, lsoa_name string, crime_type string, last_outcome string, context string, "
    "published timestamp"
)
OUTCOME = (
    "crime_id string, month string, reported_by string, falls_within string, longitude double, latitude double, "
    "location string, lsoa_code string, lsoa_name string, outcome_type string, published timestamp"
)


def street_row(crime_id, month="2016-01", lsoa="E01000001", crime_type="Theft", outcome=None, published=TS, force="Force A"):
    return (crime_id, month, force, force, 1.0, 2.0, "On or near Here", lsoa, "Alpha 001A", crime_type, outcome, None, published)


def outcome_row(crime_id, month, label, force="Force A"):
    return (crime_id, month, force, force, None, None, "No Location", None, None, label, TS)


def test_join_fanout_counts_product_and_null_group(spark):
    s = spark.createDataFrame([(x,) for x in ["a", "b", "c", None]], "crime_id string")
    o = spark.createDataFrame([(x,) for x in ["a", "a", "a", "b"]], "crime_id string")
    assert sorted(quality.join_fanout(s, o).collect(), key=str) == sorted([("a", 3), (None, 0)], key=str)


def test_max_length_ignores_trailing_blanks(spark):
    df = spark.createDataFrame([("ab  ",), ("abc",)], "s string")
    assert quality.max_length({"t": df}).collect()[0]["max_length"] == 3


def test_foreign_key_ignores_null_references(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    rows = quality.foreign_key_violations(child, [("child.k", "k", parent, "k")]).collect()
    assert [(r["key_value"], r["child_rows"]) for r in rows] == [("2", 1)]


def test_dim_geog_matches_borough_part_ignoring_case(spark):
    areas = spark.createDataFrame([("E1", "Alpha 001A"), ("E2", "Nowhere 002B")], "lsoa_code string, lsoa_name string")
    borough = dimensions.dim_borough(spark.createDataFrame([(7, " ALPHA ", 100)], "borough_id long, borough_name string, grid_id long"))
    assert [tuple(r) for r in dimensions.dim_geog(areas, borough).collect()] == [("E1", 7)]


def test_month_spine_span_and_clamp(spark):
    assert dimensions.month_spine(spark, "2012-01-01", "2018-12-15").count() == 84
    assert dimensions.month_spine(spark, "2012-01-01", "2011-01-01").count() == 1


def test_dim_date_seasons(spark):
    rows = {r["month"]: r["season"] for r in dimensions.dim_date(spark, "2015-01-01", "2015-12-01").collect()}
    assert rows[1] == "win" and rows[3] == "spr" and rows[7] == "sum" and rows[10] == "aut" and rows[12] == "win"


def test_population_key_and_null_cells(spark):
    pop = spark.createDataFrame([(" Alpha ", 1000, None, None, None, None)], "bor_name string, pop_2012 int, pop_2013 int, pop_2014 int, pop_2015 int, pop_2016 int")
    borough = dimensions.dim_borough(spark.createDataFrame([(5, "Alpha", 100), (15, "Beta", 101)], "borough_id long, borough_name string, grid_id long"))
    assert [tuple(r) for r in dimensions.dim_population(pop, borough).collect()] == [(20125, 2012, 5, 1000)]


def test_dim_weather_drops_incomplete_and_conflicting_cells(spark):
    rows = []
    for grid in (100, 101, 102):
        rows += [("2015-01-01", grid, "temperature", " 5.5"), ("2015-01-01", grid, "rainfall", "0.0")]
        if grid != 100:
            rows.append(("2015-01-01 00:00:00", grid, "sunshine", "40"))
    rows.append(("2015-01-01", 101, "temperature", "5.5"))  # exact repeat
    rows.append(("2015-01-01", 102, "rainfall", "3.0"))  # conflicting reading
    rows.append(("2015-01-01", 101, "sunshine", "NA"))
    weather = spark.createDataFrame(rows, "period string, grid_id long, variable string, value string")
    dates = dimensions.dim_date(spark, "2015-01-01", "2015-01-01")
    borough = dimensions.dim_borough(spark.createDataFrame([(1, "A", 100), (2, "B", 101), (3, "C", 102)], "borough_id long, borough_name string, grid_id long"))
    out = [tuple(r) for r in dimensions.dim_weather(weather, dates, borough).collect()]
    assert out == [(201501101, 201501, 101, 5.5, 0.0, 40.0)]
    conflicts = dimensions.weather_conflicts(weather).select("grid_id", "variable").distinct().collect()
    assert [tuple(r) for r in conflicts] == [(102, "rainfall")]


def test_label_dictionary_keeps_existing_ids(spark):
    labels = spark.createDataFrame([("A",), ("B",), ("b ",)], "crime_type string")
    existing = spark.createDataFrame([(1, "B")], "crime_type_id int, crime_type string")
    out = sorted(tuple(r) for r in dimensions.crime_type_dictionary(labels, existing).collect())
    assert out == [(1, "B"), (2, "A")]


def test_outcome_dictionary_has_one_none_member(spark):
    labels = spark.createDataFrame([(None,), ("None",), ("B",), ("A",), ("a",), ("a",)], "last_outcome string")
    out = sorted(tuple(r) for r in dimensions.first_outcome_dictionary(labels).collect())
    assert out == [(0, "None"), (1, "a"), (2, "B")]


def test_identical_asb_rows_get_distinct_stable_ids(spark):
    raw = spark.createDataFrame(
        [street_row(None, crime_type="Anti-social behaviour")] * 2 + [street_row(None, crime_type="Theft")], STREET
    )
    staged, _ = stage_street(raw)
    first = sorted(r["crime_id"] for r in cleaning.clean_street_incidents(staged).collect())
    again = sorted(r["crime_id"] for r in cleaning.clean_street_incidents(staged.repartition(3)).collect())
    assert len(first) == 2 and len(set(first)) == 2 and all(len(i) == 64 for i in first)
    assert first == again


def test_id_chunks_cover_every_copy(spark):
    raw = spark.createDataFrame([street_row(None, crime_type="Anti-social behaviour")] * 7, STREET)
    staged, _ = stage_street(raw)
    ids = [r["crime_id"] for r in cleaning.assign_missing_ids(staged, chunk_rows=3).collect()]
    assert len(ids) == 7 and len(set(ids)) == 7


def test_only_rows_with_copies_are_ranked(spark, monkeypatch):
    ranked, dedupe = [], cleaning.dedupe_incidents
    monkeypatch.setattr(cleaning, "dedupe_incidents", lambda rows: ranked.append(rows.count()) or dedupe(rows))
    asb = "Anti-social behaviour"
    rows = [street_row(i) for i in "abcdef"] + [street_row("a", lsoa=None), street_row("g", lsoa=None)]
    rows += [street_row(None, crime_type=asb)] * 3 + [street_row(None, crime_type=f" {asb} "), street_row(None, crime_type="Theft")]
    staged, _ = stage_street(spark.createDataFrame(rows, STREET))
    plain = cleaning.clean_street_incidents(staged)
    found = cleaning.clean_street_incidents(staged, repeated=cleaning.repeated_rows(staged))
    assert sorted(found.collect()) == sorted(plain.collect()) and found.count() == 10
    assert ranked == [12, 5]


def test_located_copy_survives_a_later_unlocated_copy(spark):
    raw = spark.createDataFrame(
        [street_row("x", lsoa="E01000001"), street_row("x", lsoa=None, published=TS + dt.timedelta(days=30))], STREET
    )
    staged, _ = stage_street(raw)
    out = cleaning.clean_street_incidents(staged).collect()
    assert [(r["crime_id"], r["lsoa_code"]) for r in out] == [("x", "E01000001")]


def test_latest_outcome_wins(spark):
    raw = spark.createDataFrame(
        [outcome_row("a", "2016-06", "X"), outcome_row("a", "2016-06", "X"), outcome_row("a", "2016-08", "Y "),
         outcome_row("a", "2016/09", "Z")], OUTCOME
    )
    out = cleaning.clean_outcomes(stage_outcomes(raw)).collect()
    assert [(r["month_key"], r["outcome_type"]) for r in out] == [(201608, "Y")]


def test_invalid_street_rows_are_quarantined(spark):
    raw = spark.createDataFrame([street_row("a"), street_row("b", month="2016-13"), street_row("c", crime_type="  ")], STREET)
    staged, quarantined = stage_street(raw)
    assert staged.count() == 1
    assert sorted(r["reason"] for r in quarantined.collect()) == ["malformed month", "missing crime type"]


def test_months_between_and_missing_outcome_months(spark):
    raw = spark.createDataFrame(
        [street_row(i, month="2015-11") for i in ("p", "q", "r", "s")], STREET
    )
    staged, _ = stage_street(raw)
    clean = cleaning.clean_street_incidents(staged)
    outs = cleaning.clean_outcomes(stage_outcomes(spark.createDataFrame(
        [outcome_row("p", "2016-02", "Done"), outcome_row("q", None, "Done"), outcome_row("r", "2016-13", "Done")], OUTCOME
    )))
    types = dimensions.crime_type_dictionary(clean)
    enc = loading.encode_incidents(clean, outs, types, dimensions.first_outcome_dictionary(clean), dimensions.final_outcome_dictionary(outs))
    got = {r["crime_id"]: (r["outcome_date"], r["months_between"], r["final_outcome_id"]) for r in enc.collect()}
    assert got["p"] == (201602, 3, 1)
    assert got["q"] == (None, None, 1) and got["r"] == (None, None, 1)
    assert got["s"] == (None, None, 0)


def test_ids_of_two_forces_are_shared(spark):
    enc = spark.createDataFrame([("A", "x"), ("B", "x"), ("A", "y")], "source string, crime_id string")
    assert [r["crime_id"] for r in loading.shared_ids(enc).collect()] == ["x"]


def test_efficiency_ratios_follow_first_then_final_category(spark):
    cats = [("Warning", "Penalty Issued"), ("No Consequence", "Warning"), ("Penalty Issued", "Warning"),
            ("No Consequence", "Penalty Issued"), ("No Consequence", "No Consequence")]
    inc = spark.createDataFrame(
        [(1, 201601, 20161, 2016011, "Theft", a, b) for a, b in cats],
        "borough_id short, crime_date int, pop_id int, weather_id long, type_cat string, first_cat string, final_cat string",
    )
    counts = marts.borough_month_counts(inc)
    borough = spark.createDataFrame([(1, "Alpha", 1)], "borough_id short, borough_name string, grid_id long")
    pop = spark.createDataFrame([(20161, 2016, 1, 2000)], "pop_id int, year int, borough_id short, population int")
    weather = spark.createDataFrame([(2016011, 201601, 1, 5.0, 50.0, 40.0)], "weather_id long, date_key int, grid_id long, temp double, rainfall double, sun_hours double")
    r = marts.police_efficiency(counts, borough, pop, weather).collect()[0]
    assert (r["crime_count"], r["warning_ratio"], r["penalty_ratio"]) == (5, 0.4, 0.4)
    assert r["crimes_per_1000"] == pytest.approx(2.5)


def test_seasonal_change_wraps_december_to_january(spark):
    clim = spark.createDataFrame(
        [(12, 4.0, 1.0, 1.0, 1.0), (1, 5.0, 1.0, 1.0, 1.0), (2, 0.0, 1.0, 1.0, 1.0), (3, 2.0, 1.0, 1.0, 1.0)],
        "month int, asb_rate double, rainfall double, temp double, sun_hours double",
    )
    got = {r["month"]: r["asb_diff"] for r in marts.seasonal_change(clim, "asb_rate", "asb_diff").collect()}
    assert got[1] == pytest.approx(0.25) and got[2] == pytest.approx(-1.0) and got[3] is None
    wrapped = {r["month"]: r["asb_diff"] for r in marts.seasonal_change(clim, "asb_rate", "asb_diff", {"asb_rate": 2.5}).collect()}
    assert wrapped[1] == pytest.approx(1.0)


def _trend(spark, rows):
    return spark.createDataFrame(rows, "borough string, year int, month int, theft_rate double, violent_rate double, asb_rate double, other_rate double, temp double, rainfall double, sun_hours double")


def test_forecast_multiplier_and_count_change(spark):
    trend = _trend(spark, [("Alpha", 2016, 6, 4.0, 4.0, 4.0, 4.0, 10.0, 50.0, 100.0), ("Alpha", 2016, 7, 1.0, 1.0, 1.0, 1.0, 12.0, 40.0, 130.0)])
    fc = forecast.rate_forecast(forecast.month_pairs(trend, 201606, 201607), k=0.5).collect()[0]
    assert fc["new_theft"] == pytest.approx(4.2)
    borough = spark.createDataFrame([(1, "Alpha", 1)], "borough_id short, borough_name string, grid_id long")
    pop = spark.createDataFrame([(20161, 2016, 1, 10000)], "pop_id int, year int, borough_id short, population int")
    ch = forecast.count_change(forecast.rate_forecast(forecast.month_pairs(trend, 201606, 201607), k=0.5), borough, pop).collect()[0]
    assert ch["theft_change"] == pytest.approx(2.0) and ch["other_change"] == pytest.approx(2.0)
    zero = forecast.rate_forecast(forecast.month_pairs(trend, 201606, 201607), k=0.0).collect()[0]
    assert zero["new_asb"] == zero["last_asb"]


def test_zero_base_rainfall_gives_null_forecast(spark):
    trend = _trend(spark, [("Alpha", 2016, 6, 4.0, 4.0, 4.0, 4.0, 10.0, 0.0, 100.0), ("Alpha", 2016, 7, 1.0, 1.0, 1.0, 1.0, 12.0, 40.0, 130.0)])
    fc = forecast.rate_forecast(forecast.month_pairs(trend, 201606, 201607)).collect()[0]
    assert fc["new_theft"] is None


def test_inaccuracy_default_and_as_written(spark):
    bt = spark.createDataFrame(
        [("Alpha", 1, 2, c, e) for c, e in [("Theft", 10.0), ("Antisocial", -20.0), ("Violent", 30.0), ("Other", 40.0)]],
        "borough string, base_key int, target_key int, cat string, error_pct double",
    )
    assert forecast.inaccuracy(bt).collect()[0]["inaccuracy"] == pytest.approx(15.0)
    assert forecast.inaccuracy(bt, as_written=True).collect()[0]["inaccuracy"] == pytest.approx(7.5)


def test_period_counts_null_for_absent_category(spark):
    counts = spark.createDataFrame([(1, 201607, 3, 0, 2, 0)], "borough_id short, crime_date int, theft_count long, violent_count long, asb_count long, other_count long")
    borough = spark.createDataFrame([(1, "Alpha", 1)], "borough_id short, borough_name string, grid_id long")
    r = forecast.period_counts(counts, borough).collect()[0]
    assert (r["theft"], r["violent"], r["antisocial"], r["other"]) == (3, None, 2, None)


def test_fit_coefficient_matches_brute_force(spark):
    import numpy as np

    rows = [("A", 2016, m, 1.0 + m / 10, 2.0, 0.5 * m, 0.0, 5.0 + m, 40.0 + 3 * m, 100.0 - m) for m in range(1, 7)]
    trend = _trend(spark, rows)
    got = forecast.fit_coefficient(trend).collect()[0]
    r_, y_, w_ = [], [], []
    for i in range(5):
        a, b = rows[i], rows[i + 1]
        w = ((b[7] - a[7]) / a[7] + (b[8] - a[8]) / a[8] + (b[9] - a[9]) / a[9]) / 3
        for j in range(3, 7):
            r_.append(a[j]); y_.append(b[j]); w_.append(w)
    r_, y_, w_ = map(np.array, (r_, y_, w_))
    k = float(np.sum(r_ * w_ * (y_ - r_)) / np.sum((r_ * w_) ** 2))
    assert got["terms"] == 20 and got["k"] == pytest.approx(k)
    assert got["rmse"] == pytest.approx(float(np.sqrt(np.mean((r_ * (1 + k * w_) - y_) ** 2))))


def test_regression_matches_least_squares_with_borough_dummies(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    for b, off in (("A", 1.0), ("B", 4.0), ("C", -2.0)):
        for m in range(1, 13):
            t, r, s = rng.normal(10, 3), rng.normal(60, 10), rng.normal(120, 30)
            y = off + 0.3 * t - 0.02 * r + 0.01 * s + rng.normal(0, 0.1)
            rows.append((b, 2015, m, y, y, y, y, t, r, s))
    got = {r["cat"]: r for r in analysis.weather_rate_regression(_trend(spark, rows)).collect()}
    X = np.array([[x[7], x[8], x[9]] + [1.0 * (x[0] == b) for b in "ABC"] for x in rows])
    y = np.array([x[3] for x in rows])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    assert got["Theft"]["b_temp"] == pytest.approx(beta[0]) and got["Theft"]["b_sun"] == pytest.approx(beta[2])
    assert got["Theft"]["r2"] == pytest.approx(1 - res @ res / np.sum((y - y.mean()) ** 2))


def test_multi_step_chains_multipliers(spark):
    rows = [("A", 2016, 6 + s, 2.0, 2.0, 2.0, 2.0, 10.0 + s, 50.0, 100.0) for s in range(4)]
    out = {r["step"]: r["theft_rate"] for r in forecast.multi_step(_trend(spark, rows), 201606, 3, k=3.0).collect()}
    expected, rate = {}, 2.0
    for s in range(1, 4):
        rate *= 1 + 3.0 * ((10.0 + s) / (9.0 + s) - 1) / 3
        expected[s] = rate
    assert out == pytest.approx(expected)


def test_grid_coverage_counts_missing_cells(spark):
    cells = spark.createDataFrame([(1, "a"), (2, "a"), (9, "a")], "m int, g string")
    months = spark.createDataFrame([(1,), (2,), (3,)], "m int")
    grids = spark.createDataFrame([("a",), ("b",)], "g string")
    r = quality.grid_coverage("t", cells, {"m": months, "g": grids}).collect()[0]
    assert (r["expected"], r["actual"], r["missing"]) == (6, 2, 4)


def test_audit_sample_takes_min_of_size_and_quota(spark):
    inc = spark.createDataFrame([("A", f"id{i}", 1 + i % 2, 201601, "E1") for i in range(25)] + [("A", "solo", 3, 201601, "E1")],
                                "source string, crime_id string, borough_id short, crime_date int, lsoa_code string")
    borough = spark.createDataFrame([(1, "Alpha", 1), (2, "Beta", 1), (3, "Gamma", 1)], "borough_id short, borough_name string, grid_id long")
    got = analysis.audit_sample(inc, borough, per_stratum=10, seed=7)
    counts = {r["borough"]: r["count"] for r in got.groupBy("borough").count().collect()}
    assert counts == {"Alpha": 10, "Beta": 10, "Gamma": 1}
    again = sorted(r["crime_id"] for r in analysis.audit_sample(inc.repartition(4), borough, 10, 7).collect())
    assert sorted(r["crime_id"] for r in got.collect()) == again


def test_late_rows_counts_whole_days(spark):
    raw = spark.createDataFrame(
        [street_row("a", month="2016-01", published=dt.datetime(2016, 5, 3, 6, 0)),
         street_row("b", month="2016-01", published=dt.datetime(2016, 2, 20))], STREET
    )
    got = [(r["crime_id"], r["days_late"]) for r in quality.late_rows(raw, allowed_days=30).collect()]
    assert got == [("a", 92)]


def test_crime_category_defaults(spark):
    types = spark.createDataFrame([(1, "Anti-social behaviour"), (2, "Robbery "), (3, "Drug offences"), (4, "Break-in")], "crime_type_id int, crime_type string")
    got = {r["crime_type_id"]: r["type_cat"] for r in crime_category(types).collect()}
    assert got == {1: "Antisocial", 2: "Violent", 3: "Other", 4: "Theft"}


def test_incident_dates_from_text_months(spark):
    df = spark.createDataFrame([("2015-11", "2016-02"), ("2015-11", None), ("2015-11", "2016-13"), ("2016-03", "2015-12")],
                               "month string, outcome_month string")
    got = [tuple(r) for r in loading.incident_dates(df, "month", "outcome_month").select("crime_date", "outcome_date", "months_between").collect()]
    assert got == [(201511, 201602, 3), (201511, None, None), (201511, None, None), (201603, 201512, -3)]
