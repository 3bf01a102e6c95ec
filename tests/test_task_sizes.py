"""Tests that larger raw tables increase the task count rather than the task size."""

import random
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_duckdb_query, stages_run
from weirhouse.check_sql import build_check_sql
from weirhouse.quality.queries import channel_coverage_check
from weirhouse.reports.queries import inventory_turnover
from weirhouse.session import TABLE_BYTES_PER_PARTITION, tune_partitioning
from weirhouse.sources import storage

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize("query", [channel_coverage_check, inventory_turnover])
def test_shuffle_partition_count_scales_with_table_size(
    spark, data_dir, settings, monkeypatch, query
):
    settings({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"})
    monkeypatch.setattr(storage, "size_of", lambda *_: 40 * TABLE_BYTES_PER_PARTITION)
    plan = query(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", plan)) == {"40"}
    assert spark.conf.get(ADVISORY_SIZE) == "8m"


def test_tune_partitioning_preserves_explicit_advisory_size(spark, settings):
    settings({ADVISORY_SIZE: "100m"})
    tune_partitioning(spark, 0)
    assert spark.conf.get(ADVISORY_SIZE) == "100m"


@pytest.mark.parametrize("query", [inventory_turnover])
def test_reports_deduplicate_without_shuffling_full_order_lines(
    spark, data_dir, tmp_path, settings, query
):
    settings({"spark.sql.files.openCostInBytes": "64k"})
    tables_dir = str(shutil.copytree(data_dir, tmp_path / "tables"))
    path = f"{tables_dir}/salesorderdetail.parquet"
    rng = random.Random(1)
    original_table = pq.read_table(path)
    template_row = original_table.to_pylist()[0]
    # The long, unparseable quantities are synthetic test data.
    lines = [
        template_row
        | {
            "row_no": row_no,
            "salesorderdetailid": str(row_no % 19_990),
            "orderqty": rng.randbytes(256).hex(),
        }
        for row_no in range(20_000)
    ]
    pq.write_table(
        pa.Table.from_pylist(lines, original_table.schema), path, row_group_size=1000
    )
    with stages_run(spark) as stages:
        assert_same_rows(
            query(spark, tables_dir),
            run_duckdb_query(build_check_sql(query.__name__), tables_dir),
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20_000 * 512 / 4
