"""Integrity audits agree with their reference SQL on clean and dirty tables."""

import os

import pytest

from rewatch.plans import audits
from tests.oracle import assert_same_rows, duck, reference_sql

JOBS = [
    "check_not_null",
    "check_lengths",
    "check_primary_keys",
    "check_unique",
    "check_domains",
    "check_date_order",
    "check_exclusive_refs",
    "check_foreign_keys",
    "integrity_audit",
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_audit_matches_sql(spark, data_dir, dataset, name):
    path = os.path.join(data_dir, dataset)
    df = getattr(audits, name)(spark, path)
    assert df.columns == ["table_name", "rule", "row_key", "violation_count"]
    got = df.collect()
    want = duck(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


def test_audit_reports_no_secrets(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    keys = {r.row_key for r in audits.integrity_audit(spark, path).collect()}
    users = spark.read.parquet(os.path.join(path, "users.parquet")).select("email", "password").collect()
    secrets = {v for r in users for v in r if v}
    assert not any(s in k for k in keys for s in secrets if len(s) > 3)
