"""Raw-table reports compared with their reference SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from specnorm.plans import jobs
from specnorm.plans.reports import CATEGORY_LABEL_VARIANTS_SQL, TOP_RAW_VALUES_PER_ATTRIBUTE_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _duck(sf_dir, sql):
    con = duckdb.connect()
    path = os.path.join(sf_dir, "attribute_values.parquet")
    con.execute(f"CREATE VIEW attribute_values AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _key(row):
    """Sort key that places null labels first instead of failing to compare them."""
    return tuple((v is not None, v if v is not None else "") for v in row)


def test_top_raw_values_per_attribute_matches_sql(spark, sf_dir):
    got = sorted(((r.attribute_name, int(r.rank), r.attribute_value, int(r.rows))
                  for r in jobs.top_raw_values_per_attribute(spark, sf_dir).collect()), key=_key)
    want = sorted(((a, int(k), v, int(n))
                   for a, k, v, n in _duck(sf_dir, TOP_RAW_VALUES_PER_ATTRIBUTE_SQL)), key=_key)
    assert got and got == want


def test_category_label_variants_matches_sql(spark, sf_dir):
    got = sorted(((r.label_kind, r.label_key, tuple(r.spellings), int(r.rows))
                  for r in jobs.category_label_variants(spark, sf_dir).collect()), key=_key)
    want = sorted(((k, key, tuple(sp), int(n))
                   for k, key, sp, n in _duck(sf_dir, CATEGORY_LABEL_VARIANTS_SQL)), key=_key)
    assert got == want
