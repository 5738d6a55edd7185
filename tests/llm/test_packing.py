import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendcells.llm import encoding
from spendcells.llm.encoding import Encoder, CacheMode, resolve_tokenizer_path
from spendcells.llm.packing import (
    ID_TYPE,
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from spendcells.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.helpers import rows
from tests.llm.helpers import (
    doc,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def encode_texts(
    texts: list, tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous_spans(spans) -> dict:
    """Assert that each key's (key, start, length) spans are contiguous from 0, and return the total length per key."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


def test_piece_is_assigned_to_lowest_cost_sequence_not_emptiest():
    pieces = pack_balanced(
        [6, 4, 3, 1], PackingConfig(length=10, linear_cost=0, quadratic_cost=1)
    )
    assert pieces == [
        Piece(0, 0, 6, 0, 0),
        Piece(1, 0, 4, 1, 0),
        Piece(2, 0, 3, 1, 4),
        Piece(3, 0, 1, 1, 7),
    ]


def test_piece_is_split_only_when_no_sequence_has_capacity():
    pieces = pack_balanced([27, 7, 6], PackingConfig(length=10))
    assert [(piece.document, piece.length) for piece in pieces] == [
        (0, 10),
        (0, 10),
        (0, 7),
        (1, 7),
        (2, 3),
        (2, 3),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 20))
def test_packing_uses_minimum_number_of_sequences(doc_tokens, length):
    pieces = pack_balanced(doc_tokens, PackingConfig(length=length))
    assert (
        list(assert_contiguous_spans(piece[:3] for piece in pieces).values())
        == doc_tokens
    )
    sequence_lengths = assert_contiguous_spans(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        len(sequence_lengths) == ceil(sum(doc_tokens) / length)
        and max(sequence_lengths.values(), default=0) <= length
    )


@pytest.mark.parametrize(
    ("name", "reuse"),
    [
        (PACKING_TOKENIZER, CacheMode.WORDS),
        (PACKING_TOKENIZER, CacheMode.BARE_WORDS),
        ("byte_bpe_50k.json", CacheMode.NOTHING),
    ],
)
def test_token_ids_match_tokenizer_after_cache_eviction(monkeypatch, name, reuse):
    monkeypatch.setattr(encoding, "MAX_KNOWN_WORDS", 50)
    rng = random.Random(0)
    # Generate strings that mix combining marks, punctuation, letter cases and all kinds of whitespace.
    fragments = [
        *"aB'sΣİ1. \t\n\x0b\x1c\x85\xa0 ́가😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " The",
        ", ",
        "., ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    encoder = Encoder(resolve_tokenizer_path(name), reuse)
    text_array = pa.array(texts)
    encoded = [
        ids.tolist()
        for start in range(0, 400, 40)
        for ids in encoder.encode(text_array[start : start + 40])
    ]
    assert encoded == encode_texts(texts, name)


def test_entire_corpus_is_packed_with_less_than_one_sequence_of_padding(
    spark, medium_data
):
    texts = dict(
        spark.read.parquet(f"{medium_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: np.array([*tokens, 1], ID_TYPE)
        for doc_id, tokens in zip(texts, encode_texts(texts.values()))
    }
    pieces = packed_pieces(spark, medium_data).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert assert_contiguous_spans(piece[:3] for piece in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    sequence_lengths = assert_contiguous_spans(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert (
        max(sequence_lengths) == 2048
        and 2048 * len(sequence_lengths) - sum(sequence_lengths) < 2048
    )


def test_edge_case_documents_round_trip_regardless_of_batching(spark, configure):
    doc_rows = make_edge_case_documents() + [
        doc(i, generate_text(i, 20)) for i in range(60)
    ]
    config = PackingConfig(length=64, pool_docs=20, part_bytes=700)
    encoder = Encoder(resolve_tokenizer_path(PACKING_TOKENIZER), CacheMode.BARE_WORDS)
    pieces_df = pack_documents(create_documents_df(spark, doc_rows), encoder, config)
    sequence_rows = assemble_sequences(pieces_df, config).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }
    assert {len(ids) for ids in sequences.values()} == {64}

    reconstructed = defaultdict(list)
    first_run = rows(pieces_df)
    for piece in pieces_df.orderBy("start").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        reconstructed[piece.doc_id, piece.doc_tokens, piece.copy].extend(ids.tolist())
    expected = [
        (row[0], (*ids, 1))
        for row, ids in zip(doc_rows, encode_texts([row[1] for row in doc_rows]))
    ]
    assert Counter(
        (key[0], tuple(ids)) for key, ids in reconstructed.items()
    ) == Counter(expected)

    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    assert (
        rows(
            pack_documents(
                with_conflicting_columns(create_documents_df(spark, doc_rows[::-1])),
                encoder,
                config,
            )
        )
        == first_run
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []),
            Encoder(resolve_tokenizer_path(PACKING_TOKENIZER)),
        ).count()
        == 0
    )
