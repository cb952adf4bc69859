"""The name index finds what a scan of all names finds."""

from __future__ import annotations

import pytest

from restock.operators import priorities as pr
from restock.operators.name_index import search_names, write_name_index
from restock.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_scan(spark, scratch_dir, folder):
    t = Tables(spark, str(data_dir() / folder))
    index = spark.read.parquet(write_name_index(t.skus, f"{scratch_dir}/names-{folder}"))
    for name in ("ka", "A", "in ol", "KAL  i", "no such name"):
        scanned = pr.product_search(t.skus, t.offers, t.lots, name=name)
        assert spark_rows(search_names(index, name)) == spark_rows(scanned), name


def test_names_with_odd_letters_and_without_any(spark, scratch_dir):
    rows = [(1, 1, "Öl (5%)"), (1, 1, " Aöl"), (2, 1, None), (3, 1, ""), (None, 1, "öl"), (4, 1, "x")]
    skus = spark.createDataFrame(rows, "drug_id long, form_id long, drug_name string")
    index = spark.read.parquet(write_name_index(skus, f"{scratch_dir}/names-odd-letters"))
    assert {tuple(r) for r in search_names(index, "ÖL").collect()} == {(1, 1, "Aöl", 2), (None, 1, "öl", 2)}
    assert [tuple(r) for r in search_names(index, "öl 5%").collect()] == [(1, 1, "Aöl", 1)]


def test_search_reads_only_matching_fragments(spark, scratch_dir):
    skus = spark.createDataFrame([(1, 1, "kalium")], "drug_id long, form_id long, drug_name string")
    index = spark.read.parquet(write_name_index(skus, f"{scratch_dir}/names-pushed"))
    plan = search_names(index, "kali")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(fragment,kal)" in plan
