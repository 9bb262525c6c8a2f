"""Cleansing pipelines: written tables equal the reference SQL except for the load stamp,
which is one value per run."""

import os

import pytest

from bankmart.plans import cleansing

from conftest import data_root
from oracle import assert_same, sql_text

CASES = [
    (cleansing.customer_profile_etl_job, "customer_profile_values"),
    (cleansing.churn_clean_etl_job, "churn_clean_values"),
    (cleansing.channel_catalog_etl_job, "channel_catalog_values"),
]


@pytest.mark.parametrize("job,sql", CASES)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clean_tables(spark, job, sql, size):
    source = os.path.join(data_root(), size)
    out = job(spark, source)
    assert out.select("etl_loaded_at").distinct().count() == 1
    assert_same(out.drop("etl_loaded_at"), source, sql_text(sql))
    rerun = job(spark, source)
    assert rerun.count() == out.count()
