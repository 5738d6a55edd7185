import pytest

from spendcells.operators.checks import repeated_keys
from spendcells.plans import silver
from spendcells.plans.lake import Lake
from tests.helpers import customer, create_input_df, rows, txn

TXN_IDS = ["T1", *["T2"] * 2, *["T3"] * 3, *[None] * 4]


def test_audit_does_not_reaggregate_txn_ids(spark, monkeypatch):
    monkeypatch.setattr(
        silver,
        "key_totals",
        lambda *_: pytest.fail("all ids were grouped a second time"),
    )
    lake = Lake(spark)
    customers_df = create_input_df(spark, "card_customers", [customer("C1")])
    silver.write_silver(
        lake, create_input_df(spark, "card_txns", map(txn, TXN_IDS)), customers_df
    )
    assert rows(silver.read_silver(lake), "txn_id") == [
        (None,),
        ("T1",),
        ("T2",),
        ("T3",),
    ]


@pytest.mark.parametrize("ids", [TXN_IDS, TXN_IDS[:1], []])
def test_totals_from_duplicate_ids_match_full_aggregation(spark, ids):
    bronze_df = create_input_df(spark, "card_txns", map(txn, ids))
    assert silver._compute_id_totals(
        bronze_df, repeated_keys(bronze_df, ["txn_id"])
    ) == silver._compute_id_totals(bronze_df, None)
