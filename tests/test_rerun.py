"""A rerun, or a restart over a folder left half-written, gives identical tables."""

from beatwise.plans.warehouse import WAREHOUSE_TABLES, build_warehouse
from conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_and_restart_leave_identical_tables(spark, tmp_path):
    raw = data_dir("sf0.001")
    first = build_warehouse(spark, raw, str(tmp_path / "a"))
    damaged = str(tmp_path / "b")
    # A stop part-way: one table holds rows of another, the fact is missing.
    first.table("dim_borough").write.parquet(f"{damaged}/dim_crime")
    again = build_warehouse(spark, raw, damaged)
    for name in WAREHOUSE_TABLES + ("clean_street", "incident_facts"):
        assert _same(first.table(name), again.table(name)), name
