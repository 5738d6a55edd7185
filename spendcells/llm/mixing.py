"""Mixing sources to target weights, to the word, with built-in functions only.

Each source gets a budget of words. Its documents are put in the order of a hash, and taken until
the budget is spent. A budget above the source's size repeats the whole source first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    split,
    when,
    xxhash64,
)

from spendcells.llm.corpus import (
    WORD_PATTERN,
    restore_columns,
    row_key,
    join_decisions,
    word_count,
)
from spendcells.llm.prefix_sums import with_prefix_sum
from spendcells.operators.joins import join_skewed
from spendcells.operators.ranking import with_global_row_number
from spendcells.sources.scratch import materialize, scratch


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``volume`` times the corpus's words, and no document more than ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs must be at least 1"
            )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, weighted by the cycle in turn."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "position"
    )
    turn = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[turn].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """What the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` has ``source`` and ``weight``. The sources share the mix by weight. None gets more
    than ``max_epochs`` times its size; the others share the excess, again by weight.

    Returns ``row_key``, ``doc_id``, ``size`` (words), ``source_size``, ``target`` (the source's) and
    ``taken`` (words, repeats counted). A source's ``taken`` adds up to its rounded target.

    A null or blank text has size 0, and nothing is taken of it. Null is a source like any other. A
    source without a positive weight gets nothing, and one that is listed twice gets both weights.
    Repeated rows and rows with a null or shared id each count as a document. The result does not
    depend on partitioning or on other columns. No rows give no rows.
    """
    sized = materialize(
        docs.select(
            row_key(docs),
            _source_key(),
            xxhash64(lit(mix.seed), "doc_id", "text").alias("draw"),
            word_count().alias("size"),
        )
    )
    ordered = with_prefix_sum(
        sized, "source_key", "draw", "row_key", col("size"), "before"
    )
    planned = join_skewed(
        ordered, _compute_source_targets(sized, weights, mix), "source_key", probe=sized
    )

    size = col("size")
    source_size = greatest("source_size", lit(1))
    budget = F.round("target").cast("long")
    whole_epochs = call_function("div", budget, source_size)
    in_last_epoch = least(size, greatest(budget % source_size - col("before"), lit(0)))
    taken = whole_epochs * size + in_last_epoch
    return planned.select(
        "row_key",
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """The mix that ``plan_mix`` describes: each row of ``docs``, with its columns, once per epoch that takes it.

    The document at which a source's budget ends is cut after its last word taken, and its
    ``n_chars`` follows if there is such a column.
    """
    plan = (
        plan_mix(docs, weights, mix)
        .where(col("taken") > 0)
        .select("row_key", "size", "taken")
    )
    last_epoch = call_function("div", col("taken") - 1, col("size")).cast("int")
    repeated = join_decisions(docs, plan).withColumn(
        "epoch", explode(sequence(lit(0), last_epoch))
    )
    left = col("taken") - col("epoch") * col("size")
    text = col("row.text")
    return restore_columns(
        repeated,
        text=when(left < col("size"), _first_words(text, left)).otherwise(text),
    )


def _source_key() -> Column:
    """The source as a text that is never null, so that it joins by plain equality."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Each source's ``source_size`` and ``target``. Weights are decimals, so that their sums repeat exactly."""
    weight = greatest(F.sum(col("weight").try_cast("decimal(28,15)")), lit(0))
    sizes = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(
        weights.groupBy(_source_key()).agg(weight.alias("weight")), "source_key", "left"
    )
    with scratch(sized.sparkSession) as store:
        sources = store(
            weighted.fillna(0, ["weight"]).withColumn(
                "limit", col("source_size") * mix.max_epochs
            )
        )
        target = least(
            col("limit"), col("weight") * _solve_words_per_weight(sources, mix.volume)
        )
        return materialize(
            sources.select(
                "source_key", "source_size", target.cast("double").alias("target")
            )
        )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Raise the level until the sources that are not yet at their limit take all the rest."""
    level = 0.0
    while True:
        is_full = col("weight") * level > col("limit")
        words, spent, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_full, col("limit")).otherwise(0)),
            F.sum(when(~is_full, col("weight"))),
        ).first()
        raised = (volume * words - spent) / float(open_weight) if open_weight else level
        if raised <= level:
            return level
        level = raised


def _first_words(text: Column, count: Column) -> Column:
    after = element_at(split(text, lit(WORD_PATTERN), (count + 1).cast("int")), -1)
    return F.left(text, length(text) - length(after))
