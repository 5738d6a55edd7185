from spendcells.operators.checks import measure
from spendcells.operators.task_sizes import SCAN_PARTITION_BYTES
from spendcells.plans.gate import control_totals
from tests.helpers import customer, rows, txn, write_inputs

PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def test_audits_and_control_totals_use_small_partitions(spark, monkeypatch, tmp_path):
    observed_limits = set()

    def measure_spy(df, **aggregates):
        observed_limits.update(map(spark.conf.get, PARTITION_SIZE_KEYS))
        return measure(df, **aggregates)

    for module in ("silver", "gold", "gate"):
        monkeypatch.setattr(f"spendcells.plans.{module}.measure", measure_spy)
    data_dir = write_inputs(
        tmp_path,
        card_txns=[txn("T1"), txn("T1"), txn("T2")],
        card_customers=[customer("C1")],
    )
    totals = dict(rows(control_totals(spark, data_dir)))
    assert (totals["bronze_rows"], totals["duplicate_extras"], totals["gold_txns"]) == (
        3,
        1,
        2,
    )
    assert observed_limits == {str(SCAN_PARTITION_BYTES)}
