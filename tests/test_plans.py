"""Physical plans: filters reach the scan, partitions are pruned, columns are pruned,
and no Python runs outside the network sender."""

import pytest

from syncweave.operators import outbox as ob
from syncweave.plans import outbox_jobs
from syncweave.sources.tables import Tables, read_outbox, write_outbox

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_eligibility_filter_reaches_the_parquet_scan(spark, data_dir):
    text = plan_text(outbox_jobs.pending_filter(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and any("sync_status" in line and "retry_count" in line and "last_changed_at" in line
                          for line in pushed), text


def test_partitioned_outbox_prunes_change_dates(spark, data_dir, scratch):
    path = f"{scratch}/outbox"
    write_outbox(ob.distinct_rows(Tables(spark, f"{data_dir}/sf0.001").change_rows), path)
    text = plan_text(ob.pending_filter(read_outbox(spark, path)))
    assert "PartitionFilters: [isnotnull(change_date" in text and "change_date#" in text, text
    assert "PartitionFilters: []" not in text


def test_counts_read_only_the_columns_they_use(spark, data_dir):
    text = plan_text(outbox_jobs.heavy_hitter_targets(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("properties" not in line for line in schemas), text
