from spendcells.models import habits
from spendcells.schema import CATEGORIES
from tests.helpers import assert_same_rows, build_gold_df, largest_partition_fraction


def test_partition_count_scales_with_cells_without_changing_features(
    spark, monkeypatch
):
    gold_df = build_gold_df(
        spark,
        [
            (f"C{n // 4}", f"2025-0{n % 3 + 1}", CATEGORIES[n % 8], n)
            for n in range(1_200)
        ],
    )
    expected = habits.dominant_category_features(gold_df).collect()
    monkeypatch.setattr(habits, "CELLS_PER_TASK", 50)
    features_df = habits.dominant_category_features(gold_df)
    assert largest_partition_fraction(features_df) < 0.1
    assert_same_rows(features_df.collect(), expected)
