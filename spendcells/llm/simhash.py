"""SimHash near-duplicate detection: group documents into connected components by fingerprint Hamming distance."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh64_intdigest

from spendcells.llm.components import with_connected_components
from spendcells.llm.corpus import (
    restore_columns,
    row_key,
    text_or_empty,
    join_decisions,
)
from spendcells.llm.pigeonhole import CODE_BITS, find_hamming_pairs
from spendcells.llm.workers import ship_package
from spendcells.operators.joins import join_skewed
from spendcells.sources.scratch import materialize, scratch

HASH_SEED = 42
# Number of shingle hashes unpacked into bits at a time.
_SHINGLES_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, and the maximum Hamming distance at which fingerprints match."""

    shingle_words: int = 3
    max_distance: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < CODE_BITS:
            raise ValueError(
                f"shingle_words must be at least 1, and max_distance from 0 to {CODE_BITS - 1}"
            )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Lower-casing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        block = hashes[start : start + _SHINGLES_PER_BLOCK]
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, CODE_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def simhash_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group. The pair search is exact.

    Returns ``row_key``, ``doc_id``, ``fingerprint`` (signed), ``component_id`` (the smallest id in the
    connected component) and ``kept``, which marks the group's first row by ``row_key``.

    Fingerprints are deduplicated before the search, so exact duplicates cost one row each. Null and
    blank texts have fingerprint 0 and are matched like any other. ``component_id`` is null only if
    every id in the group is null. Rows that share an id are grouped only by their texts. Duplicate
    rows get identical results. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), config.shingle_words) for text in texts],
            pa.int64(),
        )

    with scratch(spark) as store:
        fingerprints = store(
            docs.select(
                row_key(docs),
                fingerprint_udf(text_or_empty().cast("binary")).alias("node"),
            )
        )
        nodes = store(
            fingerprints.groupBy("node").agg(F.min("row_key").alias("first_id"))
        )
        edges = find_hamming_pairs(nodes, config.max_distance, store)
        components = store(
            with_connected_components(nodes, edges, store).select(
                "node", "component_id"
            )
        )
        return materialize(
            join_skewed(fingerprints, components, "node").select(
                "row_key",
                "row_key.doc_id",
                col("node").alias("fingerprint"),
                col("component_id.doc_id").alias("component_id"),
                (col("row_key") == col("component_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` by ``simhash_groups``, keeping the row with the smallest id per group with all its columns."""
    kept_keys = simhash_groups(docs, config).where("kept").select("row_key")
    return restore_columns(join_decisions(docs, kept_keys, "left_semi"))
