"""Profiling and integrity audits.

Audits return their findings as DataFrames (one row per violation or per rule), so
they run distributed over tables of any size and a job can decide to stop before it
writes.  Counting per key uses map-side-combined aggregations: a key repeated a
billion times costs one partial count per task, never a fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions import month_key, months_apart, utc_days, utc_month_key


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def join_fanout(street: DataFrame, outcomes: DataFrame, key: str = "crime_id") -> DataFrame:
    """Street ids whose left join to the outcome feed does not give exactly one row.

    For an id, the joined row count is its street rows times ``max(1, outcome rows)``;
    both sides are counted per id first, so the join itself is never materialised.
    The NULL street id forms one group with ``n = 0``.
    """
    left = street.groupBy(key).agg(F.count(F.lit(1)).alias("_left"))
    right = outcomes.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_right"))
    n = F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.col("_left") * F.greatest(F.coalesce("_right", F.lit(0)), F.lit(1)))
    return (
        left.join(right, key, "left")
        .select(F.col(key), n.cast("long").alias("n"))
        .filter(F.col("n") != 1)
    )


def most_repeated_id(street: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The non-NULL id with the most street and outcome rows (ties to the smallest)."""
    ids = street.select("crime_id").unionByName(outcomes.select("crime_id")).filter(F.col("crime_id").isNotNull())
    counted = ids.groupBy("crime_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(F.min_by("crime_id", F.struct(-F.col("n"), F.col("crime_id"))).alias("crime_id"))


def key_lookup(street: DataFrame, outcomes: DataFrame, crime_id) -> DataFrame:
    """Every street and outcome row of one id, for manual inspection.

    ``crime_id`` is a literal id or a one-row DataFrame holding it.
    """
    cols = ["crime_id", "month", "reported_by", "lsoa_code", "label", "published"]
    s = street.select(F.lit("street").alias("feed"), *[c for c in street.columns if c != "crime_type"], F.col("crime_type").alias("label"))
    o = outcomes.select(F.lit("outcome").alias("feed"), *[c for c in outcomes.columns if c != "outcome_type"], F.col("outcome_type").alias("label"))
    both = s.select("feed", *cols).unionByName(o.select("feed", *cols))
    if isinstance(crime_id, DataFrame):
        return both.join(crime_id.select("crime_id"), "crime_id", "left_semi").select("feed", *cols)
    return both.filter(F.col("crime_id") == F.lit(crime_id)).select("feed", *cols)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its total row count."""
    return _union([df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and share of every column, one scan per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = counts.unpivot("_rows", list(df.columns), "column_name", "null_count")
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("long").alias("null_count"),
                F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
            )
        )
    return _union(frames)


def max_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Longest value of every string column, ignoring trailing blanks."""
    frames = []
    for name, df in tables.items():
        cols = [c for c, t in df.dtypes if t == "string"]
        if not cols:
            continue
        agg = df.agg(*[F.max(F.length(F.rtrim(F.col(c)))).alias(c) for c in cols])
        long = agg.unpivot([], cols, "column_name", "max_length")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("max_length").cast("int")))
    return _union(frames)


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur more than once or are NULL, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col(key).isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences")
    )


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicate or NULL key values of several tables; ``tables`` maps name to (df, key)."""
    return _union([primary_key_violations(df, key, name) for name, (df, key) in tables.items()])


def foreign_key_violations(child: DataFrame, references: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Non-NULL references of one table with no parent row, with the number of child rows each.

    ``references`` holds ``(relation, column, parent, parent key)``.  All are looked up in one
    pass over the child, and only orphans are aggregated.
    """
    found = child.select(*dict.fromkeys(column for _, column, _, _ in references))
    orphans = []
    for i, (relation, column, parent, key) in enumerate(references):
        parents = parent.select(F.col(key).alias(column)).distinct().withColumn(f"_found{i}", F.lit(True))
        found = found.join(parents, column, "left")
        orphan = F.struct(F.lit(relation).alias("relation"), F.col(column).cast("string").alias("key_value"))
        orphans.append(F.when(F.col(column).isNotNull() & F.col(f"_found{i}").isNull(), orphan))
    return (
        found.select(F.inline(F.array_compact(F.array(*orphans))))
        .groupBy("relation", "key_value")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )


def check_foreign_keys(tables: Sequence[tuple[DataFrame, Sequence[tuple[str, str, DataFrame, str]]]]) -> DataFrame:
    """Orphan references of several tables, each given with its references."""
    return _union([foreign_key_violations(child, references) for child, references in tables])


def check_columns(tables: dict[str, DataFrame], rules: Sequence[tuple[str, str, str, tuple]]) -> DataFrame:
    """Count violations of column rules, one row per rule even when it has none, one scan per table.

    A rule is ``(table, column, kind, args)``: ``not_null``; ``width`` with
    ``(max_chars,)`` counted after removing trailing blanks; ``range`` with ``(lo, hi)``.
    """
    frames = []
    for table in dict.fromkeys(r[0] for r in rules):
        df = tables[table]
        mine = [r for r in rules if r[0] == table]
        aggs = []
        for i, (_, column, kind, args) in enumerate(mine):
            c = F.col(column)
            if kind == "not_null":
                bad = c.isNull()
            elif kind == "width":
                bad = F.length(F.rtrim(c.cast("string"))) > args[0]
            elif kind == "range":
                bad = (c < args[0]) | (c > args[1])
            else:
                raise ValueError(f"unknown rule {kind}")
            aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"r{i}"))
        counts = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(kind).alias("rule"),
                F.col(f"r{i}").cast("long").alias("violations"),
            )
            for i, (_, column, kind, _) in enumerate(mine)
        ]
        frames.append(counts.select(F.inline(F.array(*rows))))
    return _union(frames)


def unmapped_locations(incidents: DataFrame, geog: DataFrame) -> DataFrame:
    """Incidents whose area code is not in the geography dimension."""
    return incidents.join(geog.select("lsoa_code"), "lsoa_code", "left_anti").select("source", "crime_id", "lsoa_code")


def reconcile_fact(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Row counts of fact and dimension and how many incident keys each side lacks."""
    f = fact.select("source", "crime_id", F.lit(1).alias("_f"))
    d = dim.select("source", "crime_id", F.lit(1).alias("_d"))
    j = f.join(d, ["source", "crime_id"], "full")
    return j.agg(
        F.count("_f").alias("fact_rows"),
        F.count("_d").alias("dim_rows"),
        F.count_if(F.col("_f").isNotNull() & F.col("_d").isNotNull()).alias("matched"),
        F.count_if(F.col("_d").isNull()).alias("fact_only"),
        F.count_if(F.col("_f").isNull()).alias("dim_only"),
    )


def grid_coverage(table_name: str, cells: DataFrame, axes: dict[str, DataFrame]) -> DataFrame:
    """Expected (product of axis sizes), actual and missing cells of one table.

    ``axes`` maps each cell column to a DataFrame of that column's axis values; cells
    outside the axes are not counted.  The product is computed from the axis counts,
    never enumerated.
    """
    present = cells.select(*axes).distinct()
    sizes = []
    for column, axis in axes.items():
        values = axis.select(column).distinct()
        present = present.join(values, column, "left_semi")
        sizes.append(values.agg(F.count(F.lit(1)).alias("n")).select(F.lit(column).alias("axis"), "n"))
    sizes.append(present.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("string").alias("axis"), "n"))
    counts = _union(sizes).agg(
        F.aggregate(
            F.collect_list(F.when(F.col("axis").isNotNull(), F.col("n"))), F.lit(1).cast("long"), lambda a, x: a * x
        ).alias("expected"),
        F.max(F.when(F.col("axis").isNull(), F.col("n"))).alias("actual"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("expected").cast("long").alias("expected"),
        F.col("actual").cast("long").alias("actual"),
        (F.col("expected") - F.col("actual")).cast("long").alias("missing"),
    )


def duplicate_profile(street: DataFrame, kept: DataFrame) -> DataFrame:
    """Per force and month of the raw street feed: how dirty the rows are.

    ``kept`` is the cleaned incidents (``source``, ``month``).
    """
    g = ["reported_by", "month"]
    base = street.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("crime_id").isNull()).alias("null_ids"),
        F.count_if(F.col("lsoa_code").isNull()).alias("unlocated"),
    )
    # One shuffle of whole rows serves both the repeat count and the conflicting ids.
    unique_rows = street.distinct()
    distinct_rows = unique_rows.groupBy(*g).agg(F.count(F.lit(1)).alias("_distinct"))
    conflicting = (
        unique_rows.filter(F.col("crime_id").isNotNull())
        .groupBy(*g, "crime_id")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .filter(F.col("_variants") > 1)
        .groupBy(*g)
        .agg(F.count(F.lit(1)).alias("conflicting_ids"))
    )
    survivors = kept.groupBy(F.col("source"), F.col("month")).agg(F.count(F.lit(1)).alias("kept"))
    return (
        base.join(distinct_rows, g)
        .join(conflicting, g, "left")
        .join(
            survivors,
            (F.trim(base["reported_by"]) == survivors["source"]) & (base["month"] == survivors["month"]),
            "left",
        )
        .select(
            base["reported_by"],
            base["month"],
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
            "null_ids",
            F.coalesce("conflicting_ids", F.lit(0)).cast("long").alias("conflicting_ids"),
            "unlocated",
            F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        )
    )


def cross_force_ids(street: DataFrame) -> DataFrame:
    """Non-NULL street ids filed under more than one force (trimmed)."""
    return (
        street.filter(F.col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(
            F.count_distinct(F.trim("reported_by")).alias("forces"),
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(F.trim("reported_by"))).alias("force_list"),
        )
        .filter(F.col("forces") > 1)
    )


def late_arrivals(street: DataFrame, late_after_months: int = 2) -> DataFrame:
    """Rows per publication month and delay in months from the incident month."""
    delay = months_apart(month_key("month"), utc_month_key("published"))
    return (
        street.select(utc_month_key("published").alias("pub_month"), delay.alias("delay"))
        .groupBy("pub_month", "delay")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("late", F.col("delay") > late_after_months)
    )


def _late_micros(street: DataFrame) -> F.Column:
    next_month = F.add_months(F.try_to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd"), 1)
    return F.unix_micros("published") - F.unix_date(next_month).cast("long") * F.lit(86_400_000_000)


def late_rows(street: DataFrame, allowed_days: int = 92) -> DataFrame:
    """Raw rows published more than ``allowed_days`` after the first day of the next month.

    Rows whose month cannot be read are never late; staging rejects them with a reason.
    """
    next_month = F.add_months(F.try_to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd"), 1)
    days_late = utc_days("published") - F.unix_date(next_month)
    return (
        street.withColumn("_late_micros", _late_micros(street))
        .filter(F.col("_late_micros") > F.lit(allowed_days) * F.lit(86_400_000_000))
        .select("crime_id", "reported_by", "month", "published", days_late.cast("int").alias("days_late"))
    )


def on_time_rows(street: DataFrame, allowed_days: int = 92) -> DataFrame:
    """The rows :func:`late_rows` does not flag, with all their columns."""
    late = F.coalesce(_late_micros(street) > F.lit(allowed_days) * F.lit(86_400_000_000), F.lit(False))
    return street.filter(~late)
