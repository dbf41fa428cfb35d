"""The layout of stored counts: whole, evenly cut, and few files for each company and city."""

from collections import Counter, defaultdict

import pytest

from filingmap.operators.layout import layout_by_city_and_company
from filingmap.plans.stored import fact_layout_by_city_and_company
from filingmap.schemas import ACCESS_COUNTS


def files_to_read(rows, key):
    """Mean number of files whose range of ``key`` holds a value, over all values."""
    held = defaultdict(set)
    for r in rows:
        held[r.file_no].add(r[key])
    ranges = [(min(values), max(values)) for values in held.values()]
    values = {r[key] for r in rows}
    return sum(low <= v <= high for v in values for low, high in ranges) / len(values)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_companies_and_cities_lie_in_few_files(spark, tables_root, dataset):
    found = fact_layout_by_city_and_company(spark, f"{tables_root}/{dataset}")
    rows = found.collect()
    before = spark.read.parquet(f"{tables_root}/{dataset}/access_counts.parquet").select(*found.columns[:-1]).collect()
    assert Counter(tuple(r)[:-1] for r in rows) == Counter(map(tuple, before))
    sizes = Counter(r.file_no for r in rows)
    assert sorted(sizes) == list(range(64)) and max(sizes.values()) <= -(-len(rows) // 64)
    assert len(found.inputFiles()) == 64
    assert files_to_read(rows, "cik") <= 16 and files_to_read(rows, "geoname_id") <= 16


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, "7", 2, "2016-01-01", None)] * 3, ACCESS_COUNTS)
    assert [tuple(r)[:-1] for r in layout_by_city_and_company(table).collect()] == [(1, "7", 2, "2016-01-01", None)] * 3
    assert layout_by_city_and_company(table.where("false")).collect() == []
