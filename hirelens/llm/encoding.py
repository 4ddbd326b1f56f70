"""Turning texts into token ids inside a task.

Between operators, a document's `token_ids` are one binary value of little-endian unsigned 32-bit numbers.
"""

import functools
import itertools
import os
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hirelens.llm.kernels.arrays import list_array, lengths_to_offsets

TOKEN_ID = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_WORDS = 400_000

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class Vocabulary:
    """A file of the `tokenizers` library, at a path that every executor has, and the id that ends a document."""

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not folder:
            raise ValueError(
                f"name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(os.path.join(folder, file_name), end_id)

    def largest_id(self) -> int:
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all the texts, each followed by the end id, and their offsets. No special tokens are added."""
        ids, offsets = _load_encoder(self.path).encode(texts.cast(pa.string()))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def _each(self, texts: pa.Array) -> pa.Array:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return pa.array(
            [np.array(encode([text])[0].ids, TOKEN_ID) for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._each(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()


class _WordEncoder(_TextEncoder):
    """For a tokenizer that encodes each word by itself: the same ids, but a word is encoded only when it is new."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Whitespace(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        tokens = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self._ends_word[
            [number for token, number in tokens.items() if token.endswith(suffix)]
        ] = True

    def _plain(self, words: pa.Array) -> pa.Array:
        """Latin letters and closing punctuation only need lower case, so they skip the costly normaliser."""
        lowered = pc.utf8_lower(words).to_numpy(zero_copy_only=False)
        calls = (
            " ".join(lowered[at : at + _WORDS_PER_CALL])
            for at in range(0, len(lowered), _WORDS_PER_CALL)
        )
        encoded = (
            self._bare.encode_batch_fast([call], add_special_tokens=False)[0].ids
            for call in calls
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_ID)
        n_parts = 2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        return list_array(
            ids,
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)[
                lengths_to_offsets(n_parts)
            ],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word in the memory, which learns the new ones."""
        if len(self._words) > REMEMBERED_WORDS:
            # Frequent words are met first, so the older half is the one worth keeping.
            self._words, self._ids = (
                self._words[: REMEMBERED_WORDS // 2],
                self._ids[: REMEMBERED_WORDS // 2],
            )
        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = np.flatnonzero(places < 0)
        is_plain = pc.match_substring_regex(
            words.take(new), f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = words.take(new[is_plain])
        others = words.take(new[~is_plain])
        places[np.append(new[is_plain], new[~is_plain])] = len(self._words) + np.arange(
            len(new)
        )
        ids = pa.concat_arrays([self._ids, self._plain(plain), self._each(others)])
        self._words, self._ids = pa.concat_arrays([self._words, plain, others]), ids
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        places = self._places(words.dictionary)
        ids = self._ids.take(places).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]


@functools.lru_cache(maxsize=1)
def _load_encoder(path: str) -> _TextEncoder:
    """The word encoder if the tokenizer marks word ends and gives the same ids with it; else whole texts."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_text = _TextEncoder(tokenizer)
    word_end = getattr(tokenizer.model, "end_of_word_suffix", None)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if not word_end or any(
        len(token.split()) != 1 or token[0] != "<" for token in added
    ):
        return by_text
    by_word = _WordEncoder(tokenizer)
    probe = pa.array(
        [
            f"{letter}a{letter}{_PUNCTUATION} {letter}.{string.whitespace}It's 42"
            for letter in _LATIN_LETTERS
        ]
    )
    return (
        by_word
        if all(map(np.array_equal, by_word.encode(probe), by_text.encode(probe)))
        else by_text
    )
