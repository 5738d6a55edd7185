from spendcells.plans.silver import silver_transactions
from spendcells.sources import keyed_table, scratch
from tests.helpers import assert_same_rows, run_reference_sql


def test_silver_is_written_without_full_scratch_copy(spark, feed, monkeypatch):
    scratch_row_counts = []
    original_write = scratch._written

    def write_spy(*args):
        scratch_df = original_write(*args)
        scratch_row_counts.append(scratch_df.count())
        return scratch_df

    monkeypatch.setattr(scratch, "_written", write_spy)
    # Two of the feed's ID ranges meet this minimum run length, and one does not.
    monkeypatch.setattr(keyed_table, "SMALLEST_RUN", 10_000)
    assert_same_rows(
        silver_transactions(spark, feed).collect(),
        run_reference_sql(feed, "silver_transactions").fetchall(),
    )
    assert sum(scratch_row_counts) < 5_000
