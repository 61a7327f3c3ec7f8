"""Warehouse refresh: reruns, restarts and the sheet per stock."""

from __future__ import annotations

import os

from marketspark.plans import directory, refresh, ticks
from tests.helpers import spark_rows


def test_splitting_the_log_or_rerunning_changes_no_fact(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "split")
    os.mkdir(folder)
    for name in os.listdir(sf001):
        if name != "tick_log.parquet":
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    log = spark.read.parquet(os.path.join(sf001, "tick_log.parquet"))
    log.repartitionByRange(3, "offset").write.parquet(os.path.join(folder, "tick_log.parquet"))

    want = spark_rows(refresh.ticks_to_warehouse(spark, sf001))
    store = os.path.join(scratch_dir, "store")
    assert spark_rows(refresh.ticks_to_warehouse(spark, folder, store=store, max_files_per_trigger=1)) == want
    assert spark_rows(refresh.ticks_to_warehouse(spark, folder, store=store)) == want
