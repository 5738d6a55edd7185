from pathlib import Path

from spendcells.plans.bronze import TRANSACTIONS_FEED, write_raw_feed, ingest_feed
from spendcells.plans.lake import Lake
from spendcells.schema import TXN_COLUMNS
from tests.helpers import create_input_df, rows, txn


def test_gzipped_feed_is_ingested_unchanged_and_can_be_overwritten(spark):
    lake = Lake(spark)
    txns = [txn("T1", merchant='two\n"lines"'), txn("T2")]
    feed_dir = Path(lake.raw_dir, TRANSACTIONS_FEED.file_name)
    for batch in (txns, txns[1:]):
        write_raw_feed(
            lake,
            TRANSACTIONS_FEED,
            create_input_df(spark, "card_txns", batch),
            gzip=True,
        )
        assert {path.suffix for path in feed_dir.glob("part-*")} == {".gz"}
        bronze_df = ingest_feed(
            TRANSACTIONS_FEED, str(feed_dir), lake.bronze_transactions
        )
        assert rows(bronze_df, *TXN_COLUMNS) == [row[:6] for row in batch]
