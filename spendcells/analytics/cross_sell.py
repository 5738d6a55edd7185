"""Market basket analysis of the categories a customer spends in within a month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    when,
)

from spendcells.operators.rows import explode_rows
from spendcells.plans.layers import load_gold
from spendcells.schema import SORTED_CATEGORIES, CUSTOMER_MONTH_KEY

# A set of categories is encoded as a bitmask, with one bit per category.
CATEGORY_BITS = {name: 1 << index for index, name in enumerate(SORTED_CATEGORIES)}


def association_rules(gold: DataFrame, min_support_percent: int = 1) -> DataFrame:
    """Return all single-consequent association rules that meet the minimum support.

    A basket is the set of categories with positive spend in a customer-month. There are only 255
    possible baskets, so counting each once gives the exact support of every itemset without
    candidate generation.
    """
    category_bit = coalesce(
        *[
            when(col("merchant_category") == name, bit)
            for name, bit in CATEGORY_BITS.items()
        ]
    )
    baskets_df = (
        gold.where(col("spend") > 0)
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(bit_or(category_bit).alias("basket"))
    )
    support_df = (
        baskets_df.groupBy("basket")
        .count()
        .withColumn("items", explode(sequence(lit(0), col("basket"))))
        .where(_contains_bits(col("basket"), col("items")))
        .groupBy("items")
        .agg(F.sum("count").alias("baskets"))
        .agg(
            map_from_entries(collect_list(struct("items", "baskets"))).alias("support")
        )
    )

    def get_support_count(itemset: Column) -> Column:
        return try_element_at("support", itemset)

    antecedent = col("items")
    rule_support = get_support_count(antecedent + col("bit"))
    total_baskets = get_support_count(lit(0))
    confidence = rule_support / get_support_count(antecedent)
    antecedent_names = [
        when(_contains_bits(antecedent, lit(bit)), name)
        for name, bit in CATEGORY_BITS.items()
    ]
    return (
        support_df.withColumn("items", explode(map_keys("support")))
        .select(
            "*",
            explode_rows(
                {"consequent": lit(name), "bit": lit(bit)}
                for name, bit in CATEGORY_BITS.items()
            ),
        )
        .where(
            (antecedent > 0)
            & ~_contains_bits(antecedent, col("bit"))
            & (rule_support * 100 >= total_baskets * min_support_percent)
        )
        .select(
            concat_ws(",", *antecedent_names).alias("antecedent"),
            "consequent",
            rule_support.alias("baskets"),
            confidence.alias("confidence"),
            (confidence * total_baskets / get_support_count(col("bit"))).alias("lift"),
        )
    )


def category_cross_sell_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-sell rules between categories that co-occur in the same customer-month."""
    return association_rules(load_gold(spark, data_dir))


def _contains_bits(bitmask: Column, required_bits: Column) -> Column:
    return bitmask.bitwiseAND(required_bits) == required_bits
