import pytest

from spendcells.models import forecasts
from spendcells.operators.task_sizes import SCAN_PARTITION_BYTES
from spendcells.sources.scratch import materialize
from tests.helpers import build_gold_df, rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("own", "used"), [("1GB", str(SCAN_PARTITION_BYTES)), ("1m", "1m")]
)
def test_forecast_caps_scan_partition_size_and_restores_config(
    spark, configure, monkeypatch, tmp_path, own, used
):
    configure({MAX_PARTITION_BYTES_KEY: own})
    observed_limits = []
    monkeypatch.setattr(
        forecasts,
        "materialize",
        lambda df: observed_limits.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        or materialize(df),
    )
    forecast_df = forecasts.forecast_dominant(
        build_gold_df(spark, [("C1", "2025-05", "Fuel", 1)]), str(tmp_path), "2025-05"
    )
    assert rows(forecast_df, "customer_id", "last_category") == [("C1", "Fuel")]
    assert (observed_limits[0], spark.conf.get(MAX_PARTITION_BYTES_KEY)) == (used, own)
