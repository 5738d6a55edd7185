"""Computing and validating each cell's share of its group total, and flagging the group's dominant cell."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from spendcells.functions.numbers import to_money, money_ratio

# The sum of a group's shares may differ from 1 by at most this much.
SHARE_TOLERANCE = Decimal("0.0001")


def with_share_and_dominance(
    cells: DataFrame,
    group: Sequence[str],
    label: str,
    value: str,
    total: str,
    share: str,
    flag: str,
) -> DataFrame:
    """Add the group's signed ``total`` of ``value``, each cell's ``share`` of it, and a dominance ``flag``.

    The share is null if the total is zero. The flag is 1 on exactly one cell per group: the one with
    the highest value, breaking ties by the smallest ``label``. Groups must be small.
    """
    rank_window = Window.partitionBy(*group).orderBy(desc(value), label)
    # Reuse the ranking's sort order for the total, so that Spark computes both in one pass.
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_dominant = row_number().over(rank_window) == 1
    with_totals = cells.withColumns(
        {
            total: to_money(F.sum(value).over(total_window)),
            flag: is_dominant.cast("int"),
        }
    )
    return with_totals.withColumn(share, money_ratio(col(value), col(total)))


def share_sum_exceeds_tolerance(share: str) -> Column:
    """Build an aggregate that checks whether the sum of a group's shares differs from 1 by more than the tolerance.

    A total of a few cents can make shares so large that floating-point rounding alone exceeds the
    tolerance, so that error is allowed in addition. The result is null for a group without shares.
    """
    rounding_error = F.sum(F.abs(share)) * 1e-15
    return F.abs(F.sum(share) - 1) > float(SHARE_TOLERANCE) + rounding_error
