"""Every layer's rows carry the batch and time of the run that wrote them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.queries import building_blocks, reports


@pytest.mark.parametrize("stamped, plain, stamps", [
    (building_blocks.stamp_raw, building_blocks.table_scan,
     ["ingestion_timestamp", "batch_id", "source_system", "source_filename"]),
    (building_blocks.stamp_curated, building_blocks.table_scan, ["batch_id", "transformation_timestamp"]),
    (building_blocks.stamp_gold, reports.daily_sales_series, ["batch_id", "aggregation_timestamp"]),
])
def test_stamps_fill_every_row_and_lose_none(spark, stamped, plain, stamps):
    source_dir = f"{data_dir()}/sf0.001"
    rows = stamped(spark, source_dir)
    found = rows.agg(F.count(F.lit(1)), *[F.count(c) for c in stamps], F.count_distinct("batch_id")).first()
    assert set(found[:-1]) == {plain(spark, source_dir).count()}
    assert found[-1] == 1
