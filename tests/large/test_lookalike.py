from spendcells.queries import QUERIES
from tests.helpers import assert_same_rows


def test_lookalike_audience_does_not_rank_every_transaction(
    spark, feed, ranked_rows, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    scores = QUERIES["lookalike_audience"](spark, feed).collect()
    assert 0 < sum(ranked_rows) < 10_000
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(scores, QUERIES["lookalike_audience"](spark, feed).collect())
