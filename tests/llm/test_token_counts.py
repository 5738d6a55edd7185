import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from spendcells.llm.encoding import resolve_tokenizer_path
from spendcells.llm.queries import TOKEN_COUNT_VOCABULARY, document_token_counts
from spendcells.llm.token_counts import Unigram, count_tokens
from tests.helpers import assert_same_rows, get_physical_plan, rows
from tests.llm.helpers import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


def build_reference_tokenizer(vocabulary: Unigram) -> Tokenizer:
    """Build a ``tokenizers`` Unigram tokenizer with the same vocabulary that runs Viterbi search on whole texts."""
    min_score = min(vocabulary.scores.values())
    pieces = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary() -> Unigram:
    return Unigram.from_sentencepiece(resolve_tokenizer_path(TOKEN_COUNT_VOCABULARY))


def test_prefers_highest_score_over_fewest_pieces():
    assert Unigram({"▁": -1.0, "a": -1.0, "b": -1.0, "▁ab": -4.0}).count("ab") == 3


def test_breaks_ties_by_longer_last_piece_even_with_more_pieces():
    assert (
        Unigram(
            {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
        ).count("abc")
        == 3
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        max_size=14,
    ),
    st.text("ab é\n梦", max_size=50),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    unigram = Unigram({"▁": -2.0, **scores}, byte_fallback)
    assert unigram.count(text) == len(build_reference_tokenizer(unigram).encode(text))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.from_regex("▁?[ab]{1,3}", fullmatch=True), st.floats(-9, -0.1), min_size=1
    ),
    st.text("ab "),
)
def test_fractional_score_rounding_matches_word_splitting_reference(scores, text):
    tokenizer = build_reference_tokenizer(Unigram(scores))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("▁+[^▁]*"), "isolated")
    assert Unigram(scores).count(text) == len(tokenizer.encode(text))


def test_from_json_loads_unigram_and_rejects_other_models(tmp_path):
    build_reference_tokenizer(Unigram({"▁a": -1.0})).save(
        str(tmp_path / "unigram.json")
    )
    assert Unigram.from_json(tmp_path / "unigram.json").count("a aé") == 4
    with pytest.raises(ValueError, match="not a Unigram"):
        Unigram.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_corpus_counts_match_reference_without_shuffle(
    spark, medium_data, vocabulary
):
    tokenizer = build_reference_tokenizer(vocabulary)
    counts_df = document_token_counts(spark, medium_data)
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").collect()
    assert rows(counts_df) == sorted(
        (row.doc_id, len(tokenizer.encode(row.text))) for row in docs
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_appends_token_counts_to_edge_case_rows(spark, vocabulary):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    tokenizer = build_reference_tokenizer(vocabulary)
    counts_df = count_tokens(docs_df, vocabulary)
    assert counts_df.columns == [*docs_df.columns, "n_tokens"]
    expected = [
        (row[0], len(tokenizer.encode(row[1] or "")))
        for row in make_edge_case_documents()
    ]
    assert_same_rows(rows(counts_df, "doc_id", "n_tokens"), expected)
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []
