"""Count a unigram tokenizer's tokens without building the token sequence.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recurrence then tracks
only the best score up to each position and the number of pieces on that path.

Behaviour matches the ``tokenizers`` library's Unigram model with a Metaspace pre-tokenizer: spaces are
replaced by ``▁`` and one is prepended to the text, scores are summed in double precision, and ties
go to the path whose last piece is longer.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spendcells.llm.corpus import valid_utf8_text
from spendcells.llm.workers import ship_package

SPACE_MARKER = "▁"
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Limits for the per-worker LRU cache of token counts: number of words and characters per word.
MAX_KNOWN_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}+[^{SPACE_MARKER}]*")
_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}")


@dataclass(frozen=True)
class Unigram:
    """A unigram vocabulary with a score for each piece.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters in a word are fused into one token. Text is not normalised.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "Unigram":
        """Load the normal (non-special) pieces and their scores from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))

    @classmethod
    def from_json(cls, path: str | Path) -> "Unigram":
        """Load the Unigram model from a ``tokenizers`` JSON file."""
        model = json.loads(Path(path).read_text(encoding="utf-8"))["model"]
        if model["type"] != "Unigram":
            raise ValueError(
                f"{path} holds a {model['type']} model, not a Unigram model"
            )
        scores = {
            piece: score
            for piece_id, (piece, score) in enumerate(model["vocab"])
            if piece_id != model["unk_id"]
        }
        return cls(scores, model.get("byte_fallback", False))

    def count(self, text: str) -> int:
        """Return the number of tokens in the full text."""
        if not text:
            return 0
        escaped_text = SPACE_MARKER + text.replace(" ", SPACE_MARKER)
        words = (
            _WORD_PATTERN.findall(escaped_text)
            if self._splits_at_words
            else [escaped_text]
        )
        if max(map(len, words)) <= MAX_CACHED_WORD_LENGTH:
            return sum(map(self._remembered, words))
        return sum(
            (
                self._remembered(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._viterbi(word)
            )
            for word in words
        )

    def _viterbi(self, word: str) -> int:
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = self._with_unknowns(word, matches)
        best_scores = [0.0] + [-inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        ends_fused = [False] * (len(word) + 1)
        # Matches are ordered by end position, longest first, so a strict comparison favours the longer piece on ties.
        for last_index, (length, score, num_tokens, is_fused) in matches:
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                best_scores[end], ends_fused[end] = score, is_fused
                token_counts[end] = (
                    token_counts[start]
                    if is_fused and ends_fused[start]
                    else token_counts[start] + num_tokens
                )
        return token_counts[-1]

    def _with_unknowns(self, word: str, matches: Iterator[tuple]) -> list[tuple]:
        unknown_matches = [
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self.byte_fallback else 1,
                    not self.byte_fallback,
                ),
            )
            for index, char in enumerate(word)
            if char not in self._alphabet
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1, False))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(MAX_KNOWN_WORDS)(self._viterbi)

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _splits_at_words(self) -> bool:
        """True if no piece spans a word boundary, so words can be counted independently."""
        return not any(map(_CROSS_WORD_PATTERN.search, self.scores))


def count_tokens(docs_df: DataFrame, vocabulary: Unigram) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full ``text``, without a shuffle.

    Null or empty text counts as 0. Rows are processed independently, so null IDs, duplicate rows and other
    columns pass through; only an existing ``n_tokens`` column is overwritten. Empty input gives empty output.
    """
    ship_package(docs_df.sparkSession)
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        Unigram(dict(vocabulary.scores), vocabulary.byte_fallback)
    )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_vocab.value.count(text.as_py()) for text in texts], pa.int64()
        )

    return docs_df.withColumn("n_tokens", count_tokens_udf(valid_utf8_text()))
