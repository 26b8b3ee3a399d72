"""The first load of all tables against SQL, and the rules that the loaded tables keep."""

import os

import pytest

from rewatch.operators import audits
from rewatch.plans.first_load import initial_load
from rewatch.sources.catalogue import table_path
from rewatch.sources.snapshots import SnapshotStore
from tests.oracle import assert_same_rows, duck, reference_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_loaded_tables_keep_every_rule(spark, data_dir, scratch, dataset):
    path = os.path.join(data_dir, dataset)
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    report = initial_load(spark, path, store, quarantine).collect()
    assert_same_rows(report, duck(path).execute(reference_sql("initial_load")).fetchall())
    loaded = SnapshotStore(spark, store).read()
    assert audits.integrity_audit(loaded).collect() == []
    for name, rows in loaded.items():
        refused = spark.read.parquet(table_path(quarantine, name))
        assert "password" not in refused.columns and "rule" in refused.columns
        counts = {r.outcome: r.row_count for r in report if r.table_name == name}
        assert (rows.count(), refused.count()) == (counts.pop("accepted", 0), sum(counts.values()))
    with pytest.raises(ValueError, match="holds a snapshot"):
        initial_load(spark, path, store, quarantine)
