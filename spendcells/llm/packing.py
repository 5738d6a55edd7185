"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs a*n + b*n^2. Sequences of
equal length can therefore vary widely in cost, and a training step waits for the most expensive one.
Pieces are assigned, longest first, to the lowest-cost sequence that has room for them.

Documents are hash-partitioned into pools. This provides the random order that training needs anyway,
and makes the sequences depend only on the input rows, so task retries are deterministic.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from spendcells.llm.corpus import valid_utf8_text
from spendcells.llm.encoding import Encoder
from spendcells.llm.workers import ship_package

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# A sequence id has the pool number in its high bits and a per-pool counter in this many low bits.
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and cost model for packing.

    The default costs model a transformer with hidden size d = 2,048: 24*d^2 operations per token and
    2*d per token pair. A pool has about ``pool_docs`` documents, and is packed in chunks of at most
    ``part_bytes`` of text plus one document.
    """

    length: int = 2048
    end_id: int = 1
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (12 * 2048)
    pool_docs: int = 2048
    part_bytes: int = 12 << 20
    seed: int = 0

    def cost(self, num_tokens: int) -> float:
        """Estimate the training cost of a piece with ``num_tokens`` tokens."""
        return (
            self.linear_cost * num_tokens
            + self.quadratic_cost * num_tokens * num_tokens
        )


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at ``start`` in a document, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and split them into pieces that fill sequences.

    Returns one row per piece with ``doc_id``, ``copy``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids`` (binary, see ``ID_TYPE``). Every token of a document,
    including its end token, belongs to exactly one piece. Each chunk of a pool needs less than one
    sequence of padding in total.

    A null or empty text yields only the end token. A long text fills whole sequences, and its
    remainder is packed with other documents. Rows with a null or duplicate id are all packed, and
    ``copy`` is a 0-based index among rows with the same id and text. Other columns are ignored.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    num_pools = max(ceil(docs.count() / config.pool_docs), 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for chunk in _parts(batches, config.part_bytes):
            next_sequence_id = max(
                next_sequence_id, chunk["pool"][0].as_py() << _POOL_SHIFT
            )
            pieces = _pack_partition(
                chunk, broadcast_encoder.value, config, next_sequence_id
            )
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    hashed = docs.select(
        "doc_id", "text", xxhash64(lit(config.seed), "doc_id", "text").alias("draw")
    )
    pooled = hashed.withColumn("pool", pmod("draw", lit(num_pools)))
    ordered = pooled.repartition("pool").sortWithinPartitions("pool", "draw")
    schema = (
        f"doc_id {hashed.schema[0].dataType.simpleString()}, copy long, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, ids binary"
    )
    return ordered.withColumn("text", valid_utf8_text()).mapInArrow(
        pack_batches, schema
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to full length, ordered ``piece_lengths`` and ``cost``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids, config.length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    cost = aggregate(
        "pieces.length", lit(0.0), lambda acc, num_tokens: acc + config.cost(num_tokens)
    )
    lengths = col("pieces.length").alias("piece_lengths")
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), lengths, cost.alias("cost")
    )


def pack_balanced(doc_lengths: Sequence[int], config: PackingConfig) -> list[Piece]:
    """Pack documents with the given token counts into the minimum number of sequences.

    Each document first fills as many whole sequences as it can. The remainders are assigned, longest
    first, to the lowest-cost sequence with enough room. A remainder that fits nowhere fills the
    sequence with the most free space, and its overflow is requeued.
    """
    pieces, pending = [], []
    for doc_index, num_tokens in enumerate(doc_lengths):
        remainder = num_tokens % config.length
        for start in range(0, num_tokens - remainder, config.length):
            pieces.append(Piece(doc_index, start, config.length, len(pieces), 0))
        if remainder:
            pending.append((-remainder, doc_index, num_tokens - remainder))
    heapq.heapify(pending)

    # Piece lengths never increase, so a sequence that fits one piece stays eligible until it receives a piece.
    ineligible = [
        (0, 0.0, sequence)
        for sequence in range(len(pieces), ceil(sum(doc_lengths) / config.length))
    ]
    eligible: list[tuple[float, int, int]] = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        num_tokens = -neg_length
        while ineligible and ineligible[0][0] + num_tokens <= config.length:
            used, cost, sequence = heapq.heappop(ineligible)
            heapq.heappush(eligible, (cost, used, sequence))
        if eligible:
            cost, used, sequence = heapq.heappop(eligible)
        else:
            used, cost, sequence = heapq.heappop(ineligible)
        piece_length = min(num_tokens, config.length - used)
        pieces.append(Piece(doc_index, start, piece_length, sequence, used))
        heapq.heappush(
            ineligible,
            (used + piece_length, cost + config.cost(piece_length), sequence),
        )
        if piece_length < num_tokens:
            heapq.heappush(
                pending, (piece_length - num_tokens, doc_index, start + piece_length)
            )
    return pieces


def _parts(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into per-pool chunks regardless of input batch boundaries, numbering duplicates in ``copy``."""
    buffer = []
    buffered_bytes = 0
    prev_pool = None
    prev_hash = None
    copy_index = 0
    for batch in batches:
        copy_indices, split_points = [], []
        rows = zip(
            batch["pool"].to_pylist(),
            batch["draw"].to_pylist(),
            pc.binary_length(batch["text"]).to_pylist(),
        )
        for index, (pool, row_hash, text_bytes) in enumerate(rows):
            if prev_pool is not None and (
                pool != prev_pool or buffered_bytes >= chunk_bytes
            ):
                split_points.append(index)
                buffered_bytes = 0
            copy_index = copy_index + 1 if row_hash == prev_hash else 0
            copy_indices.append(copy_index)
            buffered_bytes = buffered_bytes + text_bytes + 1
            prev_pool = pool
            prev_hash = row_hash
        batch = batch.append_column("copy", pa.array(copy_indices, pa.int64()))
        start = 0
        for end in split_points:
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer, start = [], end
        buffer.append(batch[start:])
    if prev_pool is not None:
        yield pa.concat_batches(buffer)


def _pack_partition(
    chunk: pa.RecordBatch,
    encoder: Encoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    end_token = np.array([config.end_id], ID_TYPE)
    tokenized_docs = [
        np.concatenate([ids, end_token], dtype=ID_TYPE)
        for ids in encoder.encode(chunk["text"])
    ]
    doc_lengths = [len(ids) for ids in tokenized_docs]
    pieces = sorted(
        pack_balanced(doc_lengths, config),
        key=lambda piece: (piece.sequence, piece.offset),
    )
    ids = [
        tokenized_docs[piece.document][
            piece.start : piece.start + piece.length
        ].tobytes()
        for piece in pieces
    ]
    doc_index, start, length, sequence, offset = np.array(pieces, np.int64).T
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_index),
            "copy": chunk["copy"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": np.array(doc_lengths, np.int64)[doc_index],
            "sequence_id": sequence + first_sequence_id,
            "offset": offset,
            "ids": pa.array(ids, pa.binary()),
        }
    )
