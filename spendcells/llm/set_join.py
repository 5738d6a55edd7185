"""Exact Jaccard self-join that finds every set similar to an earlier one, using only built-in Spark functions.

With tokens in a global order, rarest first, two similar sets share a token in their prefixes
(prefix filter). Their sizes are close (length filter), and enough tokens follow the shared one
(positional filter). See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.
Two more filters avoid most verifications: a parity bitmap gives a lower bound on the number of
differing tokens, and large sets use extended prefixes that must share several tokens.

A large cluster of near duplicates would generate a quadratic number of pairs. One match per set is
enough, so each member is first compared with the cluster's earliest set. Unmatched sets are compared
with more members in each later round, and with all remaining members in the last. A set with many
matches is resolved early, so each round generates only a few pairs per set.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendcells.llm.tiles import TILE_COLUMNS, assign_tiles
from spendcells.operators.hot_keys import find_hot_keys
from spendcells.operators.joins import join_skewed
from spendcells.operators.key_filter import prefilter_by_keys
from spendcells.operators.rows import create_literal_df
from spendcells.sources.scratch import Materializer

# The prefix length and the required prefix overlap each grow by one per this many tokens in the set.
TOKENS_PER_REQUIRED_MATCH = 128
# A token is hot if its prefix count, in a 1-in-N sample of the sets, reaches the same-size or total threshold.
# Some tokens that reach only half the total threshold are also flagged.
# This only selects the join strategy for a token's pairs; it never changes the result.
HOT_TOKEN_SAMPLE_FACTOR = 8
HOT_TOKEN_SAME_SIZE_THRESHOLD = 3
HOT_TOKEN_TOTAL_THRESHOLD = 2_000
# Each round compares against this many times as many of a hot token's sets as the previous round.
ROUND_GROWTH_FACTOR = 64
TILE_ROWS = 2_000

PARITY_COLUMNS = ("low_parity", "high_parity")
_ENTRY_COLUMNS = ("id", "size", "place", *PARITY_COLUMNS)


class SetSource(NamedTuple):
    """Defines how the input sets are ordered, loaded and compared.

    ``order`` holds the sort keys that decide which set is earlier. ``fetch`` returns the ``id``, ``size``
    and ``content`` of materialized sets. ``union_size`` counts the distinct tokens across two contents.
    """

    order: Sequence[Column]
    fetch: Callable[[DataFrame], DataFrame]
    union_size: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class JaccardBounds:
    """Filter bounds derived from a Jaccard threshold. All compare whole numbers to avoid rounding errors."""

    threshold: Fraction

    def reaches(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and this sum of sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            _as_double(overlap) * (numerator + denominator)
            >= _as_double(total_size) * numerator
        )

    def witnesses(self, size: Column) -> Column:
        """Return the number of tokens two prefixes must share, given the size of the smaller set."""
        return least(
            floor(size / TOKENS_PER_REQUIRED_MATCH) + 1,
            _ceil_multiply(size, self.threshold),
        )

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length needed to find matching sets of any size."""
        return size - _ceil_multiply(size, self.threshold) + self.witnesses(size)

    def prefix_for(self, size: Column, min_other_size: Column) -> Column:
        """Return the shorter prefix length needed to find matching sets of at least ``min_other_size``."""
        min_overlap = _ceil_multiply(
            size + min_other_size, self.threshold / (1 + self.threshold)
        )
        return size - min_overlap + self.witnesses(size)

    def is_indexed(self) -> Column:
        """Return whether an entry is in the index prefix, which covers matching sets of equal or larger size."""
        return col("place") < self.prefix_for(col("size"), col("size"))

    def may_match(self) -> Column:
        """Return whether an entry and an ``other_`` entry of the same token pass the parity, length and positional filters."""
        size = col("size")
        other_size = col("other_size")
        total_size = _as_double(size) + other_size
        min_size = least(size, other_size)
        differing_bits = [
            bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
            for name in PARITY_COLUMNS
        ]
        max_overlap = (total_size - differing_bits[0] - differing_bits[1]) * 0.5
        remaining_tokens = (
            least(size - col("place"), other_size - col("other_place")) - 1
        )
        return (
            self.reaches(max_overlap, total_size)
            & self.reaches(min_size, total_size)
            & self.reaches(remaining_tokens + self.witnesses(min_size), total_size)
        )


def constant_array(values: Sequence[int]) -> Column:
    """Build a lookup array from a single literal. ``lit`` would create an expression for every element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def with_signatures(
    df: DataFrame,
    hashes_col: str,
    rank: Callable[[Column], Column],
    bounds: JaccardBounds,
) -> DataFrame:
    """Replace ``hashes_col``, an array of distinct token hashes, with the signature columns used by the join.

    Adds ``size``, ``prefix``, ``digest`` (a hash of the whole set), and a 128-bit parity bitmap in two
    64-bit words, where each token flips one bit. ``rank`` maps a token hash to its sort key.
    """
    bit_masks = constant_array([-(1 << 63), *(1 << bit for bit in range(63))])
    zero = lit(0).cast("long")
    zero_position = array_position("by_sign", 0).cast("int")

    def compute_parity(tokens: Column) -> Column:
        return aggregate(
            tokens,
            zero,
            lambda acc, token: acc.bitwiseXOR(bit_masks[token.bitwiseAND(63)]),
        )

    # A hash's sign selects its parity word. Sorting around a zero sentinel splits by sign more cheaply than a second pass.
    by_sign = df.withColumn("by_sign", sort_array(concat(hashes_col, array(zero))))
    halves = {
        "low": F.slice("by_sign", zero_position + 1, F.size(hashes_col)),
        "high": F.slice("by_sign", 1, zero_position - 1),
    }
    ranked = by_sign.withColumns(halves).withColumns(
        {
            "size": F.size("low") + F.size("high"),
            "low_parity": compute_parity(col("low")),
            "high_parity": compute_parity(col("high")),
            # Make the keys non-nullable so that Spark sorts them as primitives.
            "ranked": sort_array(
                transform(hashes_col, lambda token: coalesce(rank(token), zero))
            ),
        }
    )
    prefix = F.slice("ranked", 1, bounds.prefix_length(col("size")).cast("int"))
    signatures = ranked.withColumns({"prefix": prefix, "digest": xxhash64("ranked")})
    return signatures.drop(hashes_col, "by_sign", *halves, "ranked")


def find_near_duplicate_sets(
    sets: DataFrame,
    source: SetSource,
    bounds: JaccardBounds,
    num_passes: int,
    store: Materializer,
) -> DataFrame:
    """Return every set that is similar to an earlier one.

    ``sets`` must be materialized, with a unique ``id`` and the columns added by ``with_signatures``.
    The main join runs in ``num_passes`` sequential passes, so only one pass's shuffle is on disk at a time.
    """
    entries = sets.select("*", posexplode("prefix").alias("place", "bucket")).select(
        "bucket", *_ENTRY_COLUMNS
    )
    hot_tokens = store(_find_hot_tokens(entries, bounds))
    hot_entries = store(join_skewed(entries, hot_tokens, "bucket", "left_semi"))
    cold_entries = join_skewed(
        _banded_entries(sets, bounds), hot_tokens, "bucket", "left_anti"
    )

    batches = [
        cold_entries.where(col("bucket") % num_passes == pass_index)
        for pass_index in range(num_passes)
    ]
    token_matches = reduce(
        DataFrame.unionAll,
        [store(_join_on_prefix_tokens(batch, bounds)) for batch in batches],
    )
    # A similar pair with too few token matches here must share a hot token, so the hot-token path finds it.
    overlapping_pairs = (
        token_matches.groupBy("id", "other_id", "witnesses")
        .count()
        .where(col("count") >= col("witnesses"))
    )
    candidates = store(overlapping_pairs.select("id", "other_id"))

    # Only the remaining sets need ordered ids, which avoids sorting all the signatures.
    candidate_ids = candidates.select(
        explode(array("id", "other_id")).alias("id")
    ).unionAll(hot_entries.select("id"))
    ranked_sets = store(
        _with_order_rank(
            sets.drop("prefix", *PARITY_COLUMNS),
            store(candidate_ids.distinct()),
            source.order,
        )
    )
    pairs = _replace_id_with_rank(
        _replace_id_with_rank(candidates, "id", ranked_sets),
        "other_id",
        ranked_sets,
        probe=candidates,
    )
    ordered_pairs = pairs.select(
        greatest("id", "other_id").alias("id"),
        least("id", "other_id").alias("other_id"),
    )
    contents = store(source.fetch(ranked_sets.withColumn("id", col("turn"))))
    matched = _verify_in_rounds(
        store(ordered_pairs),
        store(_replace_id_with_rank(hot_entries, "id", ranked_sets)),
        contents,
        source,
        bounds,
        store,
    )
    return ranked_sets.join(matched.toDF("turn"), "turn", "left_semi").drop("turn")


def _with_order_rank(
    sets: DataFrame, ids: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Filter ``sets`` to the materialized ``ids`` and add a rank column, ``turn``, that increases with ``order_by``."""
    filtered_sets = prefilter_by_keys(sets, ids).join(ids, "id", "left_semi")
    sorted_sets = filtered_sets.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_sets.withColumn("turn", monotonically_increasing_id())


def _replace_id_with_rank(
    df: DataFrame, id_col: str, ranked_sets: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Replace each set id in ``id_col`` with that set's rank (``turn``)."""
    ranks = ranked_sets.select(col("id").alias(id_col), "turn")
    return (
        join_skewed(df, ranks, id_col, probe=probe)
        .withColumn(id_col, col("turn"))
        .select(*df.columns)
    )


def _verify_in_rounds(
    candidates: DataFrame,
    hot_entries: DataFrame,
    contents: DataFrame,
    source: SetSource,
    bounds: JaccardBounds,
    store: Materializer,
) -> DataFrame:
    """Verify one likely pair per set, then verify the remaining pairs of unmatched sets in rounds."""

    def verify(pairs: DataFrame) -> DataFrame:
        return store(_verify_pairs(store(pairs), contents, source.union_size, bounds))

    likely_pairs = candidates.unionAll(_pair_with_earliest(hot_entries, bounds, store))
    matched = verify(
        likely_pairs.groupBy("id").agg(F.min("other_id").alias("other_id"))
    )
    scheduled_entries = store(_with_round_number(hot_entries, store))
    for round_number in range(
        1, (scheduled_entries.agg(F.max("sweep")).first()[0] or 1) + 1
    ):
        unmatched = store(hot_entries.join(matched, "id", "left_anti"))
        later, earlier = assign_tiles(
            unmatched,
            scheduled_entries.where(col("sweep") == round_number),
            "id",
            TILE_ROWS,
            store,
        )
        pairs = _earlier_candidates(
            later.join(_with_other_prefix(earlier), list(TILE_COLUMNS)), bounds
        )
        if round_number == 1:
            pairs = pairs.unionAll(candidates.join(matched, "id", "left_anti"))
        matched = matched.unionAll(verify(pairs.distinct()))
    return matched


def _with_round_number(hot_entries: DataFrame, store: Materializer) -> DataFrame:
    """Add ``sweep``, the 1-based round in which an entry is compared against, from its hashed position in its bucket."""
    with_counts = join_skewed(
        hot_entries, store(hot_entries.groupBy("bucket").count()), "bucket"
    )
    position = (xxhash64("id") / 2.0**64 + 0.5) * col("count")
    round_number = (
        floor(log(float(ROUND_GROWTH_FACTOR), greatest(position, lit(1.0)))) + 1
    )
    return with_counts.select(*hot_entries.columns, round_number.alias("sweep"))


def _find_hot_tokens(entries: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return the tokens that would generate too many pairs or skew the join by sending too many entries to one task."""
    sampled = entries.where(
        bounds.is_indexed() & (pmod(xxhash64("id"), lit(HOT_TOKEN_SAMPLE_FACTOR)) == 0)
    )
    # Unless one is hot itself, the sizes up to this limit contribute less than half of ``HOT_TOKEN_TOTAL_THRESHOLD``.
    small_size_limit = HOT_TOKEN_TOTAL_THRESHOLD // (2 * HOT_TOKEN_SAME_SIZE_THRESHOLD)
    size_counts = sampled.groupBy("bucket", "size").count()
    significant_counts = size_counts.where(
        (col("count") >= HOT_TOKEN_SAME_SIZE_THRESHOLD)
        | (col("size") > small_size_limit)
    )
    is_hot = (F.max("count") >= HOT_TOKEN_SAME_SIZE_THRESHOLD) | (
        F.sum("count") >= HOT_TOKEN_TOTAL_THRESHOLD // 2
    )
    tokens = significant_counts.groupBy("bucket").agg(is_hot.alias("is_crowded"))
    skewed_tokens = create_literal_df(
        entries.sparkSession,
        [(token,) for token in find_hot_keys(entries, "bucket")],
        "bucket long",
    )
    return tokens.where("is_crowded").select("bucket").unionAll(skewed_tokens)


def _banded_entries(sets: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Explode each set into an entry per size ``band`` that can hold a match no larger than it, and per prefix token.

    Sizes are grouped into power-of-two bands, so most pairs of very different sizes are never generated.
    A set is ``indexed`` only in its own band.
    """
    size, band = col("size"), col("band")
    min_match_size = _ceil_multiply(size, bounds.threshold)
    banded = sets.withColumn(
        "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
    )
    min_other_size = greatest(min_match_size, call_function("shiftleft", lit(1), band))
    is_own_band = call_function("shiftright", size, band) == 1
    prefix_lengths = struct(
        bounds.prefix_for(size, min_other_size).cast("int").alias("probe_length"),
        when(is_own_band, bounds.prefix_for(size, size))
        .otherwise(0)
        .alias("index_length"),
    )
    # Use ``inline`` because, as plain columns, the lengths would be recomputed for every token.
    with_lengths = banded.select("*", inline(array(prefix_lengths)))
    entries = with_lengths.select("*", posexplode("prefix").alias("place", "bucket"))
    is_indexed = (col("place") < col("index_length")).alias("indexed")
    return entries.where(col("place") < col("probe_length")).select(
        "bucket", "band", is_indexed, *_ENTRY_COLUMNS
    )


def _join_on_prefix_tokens(entries: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return a row for each prefix token that a set shares with a smaller set, if the pair passes the filters."""
    # Every column of a shuffled row takes eight bytes, so bit-pack the three small ones into a single long.
    packed = shiftleft(col("size").cast("long"), 32).bitwiseOR(
        shiftleft(col("place").cast("long"), 1)
    )
    # If the column were nullable, Spark would add a null filter to one side and no longer reuse the shuffle.
    packed = coalesce(packed.bitwiseOR(col("indexed").cast("long")), lit(0)).alias(
        "shape"
    )
    partitioned = entries.select(
        xxhash64("bucket", "band").alias("bucket"), "id", packed, *PARITY_COLUMNS
    ).repartition("bucket")
    # Both sides reuse one shuffle. A plain filter would be pushed below it, forcing a second shuffle for the index.
    index = partitioned.withColumn(
        "other_shape", explode(when(col("shape").bitwiseAND(1) == 1, array("shape")))
    )
    pairs = partitioned.join(_with_other_prefix(index.drop("shape")), "bucket")
    for side in ("", "other_"):
        position = shiftright(f"{side}shape", 1).bitwiseAND((1 << 31) - 1)
        pairs = pairs.withColumns(
            {f"{side}size": shiftright(f"{side}shape", 32), f"{side}place": position}
        )
    size = col("size")
    other_size = col("other_size")
    is_larger = (size > other_size) | (
        (size == other_size) & (col("id") > col("other_id"))
    )
    token_matches = pairs.where(
        (col("id") != col("other_id")) & bounds.may_match() & is_larger
    )
    return token_matches.select(
        greatest("id", "other_id").alias("id"),
        least("id", "other_id").alias("other_id"),
        bounds.witnesses(other_size).alias("witnesses"),
    )


def _size_band(size: Column) -> Column:
    """Return the index of the highest set bit of ``size``, i.e. ``floor(log2(size))``."""
    return length(F.bin(size)) - 1


def _pair_with_earliest(
    hot_entries: DataFrame, bounds: JaccardBounds, store: Materializer
) -> DataFrame:
    """Pair each set with the earliest set that has the same size and hot token."""
    keyed_entries = hot_entries.withColumn("crowd", xxhash64("bucket", "size"))
    earliest_entries = (
        keyed_entries.groupBy("crowd")
        .agg(F.min(struct(*_ENTRY_COLUMNS)).alias("leader"))
        .select("crowd", "leader.*")
    )
    return _earlier_candidates(
        join_skewed(
            keyed_entries, store(_with_other_prefix(earliest_entries)), "crowd"
        ),
        bounds,
    )


def _earlier_candidates(pairs: DataFrame, bounds: JaccardBounds) -> DataFrame:
    return pairs.where((col("other_id") < col("id")) & bounds.may_match()).select(
        "id", "other_id"
    )


def _verify_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    union_size: Callable[[Column, Column], Column],
    bounds: JaccardBounds,
) -> DataFrame:
    """Return the later ids of the materialized ``pairs`` that meet the threshold, comparing actual tokens, not hashes."""
    other_contents = _with_other_prefix(contents).withColumnRenamed(
        "content", "other_content"
    )
    with_content = join_skewed(
        pairs, prefilter_by_keys(contents, pairs.select("id")), "id"
    )
    joined = join_skewed(
        with_content,
        prefilter_by_keys(other_contents, pairs.select("other_id")),
        "other_id",
        probe=pairs,
    )
    total_size = _as_double(col("size")) + col("other_size")
    is_similar = bounds.reaches(
        total_size - union_size(col("content"), col("other_content")), total_size
    )
    return (
        joined.groupBy("id")
        .agg(bool_or(is_similar).alias("is_similar"))
        .where("is_similar")
        .select("id")
    )


def _with_other_prefix(entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {name: f"other_{name}" for name in _ENTRY_COLUMNS}
    )


def _as_double(count: Column) -> Column:
    """Cast a count to double to avoid arithmetic overflow checks. Integers stay exact up to 2 ** 53."""
    return count.cast("double")


def _ceil_multiply(size: Column, factor: Fraction) -> Column:
    scaled = size.cast("long") * factor.numerator + (factor.denominator - 1)
    return call_function("div", scaled, lit(factor.denominator))
