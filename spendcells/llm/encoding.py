"""Turning batches of texts into token ids inside a task."""

import os
import string
from collections.abc import Callable
from enum import Enum, auto
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker remembers the ids of at most this many words, which take about 45 bytes each.
MAX_KNOWN_WORDS = 2_000_000
# The tokenizer's results are large objects, so it is given only so many texts at a time.
TEXTS_PER_CALL = 2_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that the variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class CacheMode(Enum):
    """What a worker encodes only once. That gives the same ids several times faster, if the tokenizer allows it."""

    NOTHING = auto()
    # For a tokenizer that drops white space and never joins across it.
    WORDS = auto()
    # For one that also lower-cases, and parts letters from punctuation.
    BARE_WORDS = auto()


class Encoder:
    """A ``tokenizers`` JSON file, read where the job is submitted and sent to the workers."""

    def __init__(self, path: str | Path, reuse: CacheMode = CacheMode.NOTHING) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._reuse = reuse
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text, without special tokens around them."""
        if self._reuse == CacheMode.NOTHING:
            ids = self._encode_each(texts)
        else:
            ids = _encode_by_word(
                texts,
                (
                    self._ids_of_words
                    if self._reuse == CacheMode.WORDS
                    else self._ids_by_bare_words
                ),
            )
        flat = ids.values.to_numpy()
        bounds = ids.offsets.to_pylist()
        return [flat[start:end] for start, end in zip(bounds, bounds[1:])]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            some = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)

    def _ids_by_bare_words(self, words: pa.Array) -> pa.ListArray:
        """Only plain ASCII words are taken apart, since no normalisation can treat those differently."""
        letters = pc.ascii_rtrim(words, ".,")
        marks = pc.ascii_ltrim(words, string.ascii_letters)
        spaced = pc.binary_join_element_wise(pc.ascii_lower(letters), marks, " ")
        return _encode_by_word(
            pc.if_else(pc.ascii_is_alpha(letters), spaced, words), self._ids_of_words
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._known_words) > MAX_KNOWN_WORDS:
            # The words that were met first are mostly the frequent ones.
            self._known_words = self._known_words[: MAX_KNOWN_WORDS // 2]
            self._known_ids = self._known_ids[: MAX_KNOWN_WORDS // 2]
        asked = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new_words = words.filter(places < 0)
        places[places < 0] = len(self._known_words) + np.arange(len(new_words))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(new_words)]
        )
        return self._known_ids.take(places)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    coded = words.flatten().dictionary_encode()
    word_ids = encode_distinct(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(words.offsets), word_ids.values
    )
