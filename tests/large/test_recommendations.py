from spendcells.models import recommendations
from spendcells.operators.rows import expand_ranges, create_literal_df
from tests.helpers import rows


def test_only_low_ranked_candidates_are_joined_with_purchase_history(
    spark, monkeypatch
):
    expanded_dfs = []

    def expand_ranges_spy(*args):
        expanded_dfs.append(expand_ranges(*args))
        return expanded_dfs[-1]

    monkeypatch.setattr(recommendations, "expand_ranges", expand_ranges_spy)
    merchants = [f"M{i:03d}" for i in range(100)]
    history = {
        f"C{count:02d}": merchants[:count] for count in (1, 54, 55, 63, 64, 65, 95)
    }
    purchases = [
        (customer_id, merchant_id, 1)
        for customer_id in history
        for merchant_id in history[customer_id]
    ]
    profiles = [
        (merchant_id, "Fuel", 200 - i) for i, merchant_id in enumerate(merchants)
    ]
    recommendations_df = recommendations.recommend(
        create_literal_df(
            spark, purchases, "customer_id string, merchant_id string, purchases bigint"
        ),
        create_literal_df(
            spark, profiles, "merchant_id string, category string, customers bigint"
        ),
    )
    expected = [
        (customer_id, rank, merchant_id)
        for customer_id in history
        for rank, merchant_id in enumerate(
            merchants[len(history[customer_id]) :][:10], 1
        )
    ]
    assert (
        rows(recommendations_df, "customer_id", "offer_rank", "merchant_id") == expected
    )
    assert {row.customer_id for row in expanded_dfs[0].collect()} == {
        "C55",
        "C63",
        "C64",
        "C65",
        "C95",
    }
