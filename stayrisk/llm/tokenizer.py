"""Batch text encoding with a `tokenizers` file.

A byte-level BPE tokenizer pre-tokenizes a text into words and never merges across them. Texts are
therefore split at guaranteed pre-tokenizer boundaries, and the library encodes each distinct word
once per task. This gives the same ids as encoding the whole text, at a fraction of the cost. All
other tokenizer types encode whole texts.
"""

import json
import os
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stayrisk.llm.ragged import RaggedArray, lengths_to_bounds

DEFAULT_FILE = "byte_bpe_50k.json"
REMEMBERED_WORDS = 650_000
WORDS_PER_INPUT = 200


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy.

    With `specials_as_text`, special token strings inside a text are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    size: int
    splits_at_words: bool
    specials_as_text: bool = False

    @classmethod
    def load(cls, path: str | None = None, specials_as_text: bool = False) -> Self:
        """Read a tokenizer file, by default `DEFAULT_FILE` in the `TOKENIZER_DIR` directory.

        The tokenizer is only built inside tasks, because a process cannot reclaim the memory used.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        # Disable post-processing, which would add special tokens and trim offsets.
        overrides = dict.fromkeys(["truncation", "padding", "post_processor"])
        config = json.loads(file.read_bytes()) | overrides
        vocab = config["model"]["vocab"]
        ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
        size = (
            max(chain(ids, (token["id"] for token in config.get("added_tokens", []))))
            + 1
        )
        return cls(
            json.dumps(config), size, _is_byte_level_bpe(config), specials_as_text
        )

    def encoder(self) -> "Encoder":
        """Build an encoder for one task. Parallelism is off by default, as a task has one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        return (
            CachedWordEncoder(tokenizer, self.size)
            if self.splits_at_words
            else Encoder(tokenizer)
        )


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether this is plain byte-level BPE, whose tokens concatenate to the input bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    # Older files omit the model type and `use_regex`.
    is_bpe = "merges" in model and model.get("type", "BPE") == "BPE"
    return (
        is_bpe
        and (pre_tokenizer.get("type"), config.get("normalizer")) == ("ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


class Encoder:
    """Encodes non-null text columns as token ids. No special tokens are added."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids as little-endian uint32."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return _extract_token_ids(encodings)

    def spans(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token offsets as (start, end) in code points.

        Tokens that cover only part of a multi-byte character all span that whole character.
        """
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        spans = np.array([span for enc in encodings for span in enc.offsets], np.int64)
        return RaggedArray(
            spans.reshape(-1, 2), lengths_to_bounds([len(enc) for enc in encodings])
        )


class CachedWordEncoder(Encoder):
    """A byte-level BPE encoder that caches token ids per word."""

    def __init__(self, tokenizer: Tokenizer, size: int) -> None:
        super().__init__(tokenizer)
        self._token_bytes = np.zeros(size, np.int64)
        vocab = tokenizer.get_vocab()
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        added = {
            n: t.content.encode()
            for n, t in tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes[list(added)] = list(map(len, added.values()))
        self._splits = _SafeSplitPoints(never_before=b"".join(added.values()))
        self._forget()

    def ids(self, texts: pa.Array) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        is_split = self._splits.within(utf8.values)
        is_split[utf8.bounds] = True
        word_bounds = np.flatnonzero(is_split)
        words = RaggedArray(utf8.values, word_bounds).to_binary().dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        tokens = self._known.take(cache_indices[words.indices.to_numpy()])
        return RaggedArray(
            tokens.values, tokens.bounds[np.searchsorted(word_bounds, utf8.bounds)]
        )

    def spans(self, texts: pa.Array) -> RaggedArray:
        utf8 = RaggedArray.from_binary(texts)
        ids = self.ids(texts)
        char_offsets = lengths_to_bounds(utf8.values & 0xC0 != 0x80)
        byte_offsets = lengths_to_bounds(self._token_bytes[ids.values])
        spans = np.stack(
            [char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]]
        )
        spans -= np.repeat(char_offsets[utf8.bounds[:-1]], ids.lengths())
        return RaggedArray(spans.T, ids.bounds)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._known = RaggedArray(np.empty(0, "<u4"), np.zeros(1, np.int64))

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the indices of distinct `words` in the `_known` cache, encoding misses first."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        # It is faster to build the hash table on the small batch and probe with the large cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = pc.indices_nonzero(matches.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        new_ids = self._encode_words(RaggedArray.from_binary(words.take(misses)))
        self._known = RaggedArray(
            np.concatenate([self._known.values, new_ids.values]),
            np.concatenate(
                [self._known.bounds, self._known.bounds[-1] + new_ids.bounds[1:]]
            ),
        )
        return cache_indices

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode words, concatenating them wherever the tokenizer is sure to split them again."""
        is_break = ~self._splits.within(words.values)[words.bounds]
        is_break[::WORDS_PER_INPUT] = True
        inputs = (
            RaggedArray(words.values, words.bounds[is_break])
            .to_binary()
            .view(pa.string())
        )
        ids = super().ids(inputs).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), words.bounds),
        )


class _SafeSplitPoints:
    """A subset of the positions where byte-level BPE always splits, regardless of wider context.

    These lie between a one- or two-byte letter and a non-letter ASCII character, and between a
    visible ASCII character and a space.
    """

    _AFTER_LETTER, _AFTER_VISIBLE = 1, 2

    def __init__(self, never_before: bytes) -> None:
        self._by_last_two = np.zeros((256, 256), np.uint8)
        self._by_next = np.zeros(256, np.uint8)
        self._by_last_two[:, ord("!") : ord("~") + 1] = self._AFTER_VISIBLE
        for char in map(chr, range(0x800)):
            *lead_bytes, last_byte = char.encode()
            if char.isalpha():
                self._by_last_two[
                    lead_bytes or slice(None), last_byte
                ] |= self._AFTER_LETTER
            elif char.isascii():
                self._by_next[last_byte] = self._AFTER_LETTER
        self._by_next[ord(" ")] |= self._AFTER_VISIBLE
        self._by_next[list(never_before)] = 0

    def within(self, utf8: np.ndarray) -> np.ndarray:
        """Return a mask of the safe split points among the n + 1 boundaries of n bytes."""
        candidates = np.flatnonzero(self._by_next.take(utf8[2:]) > 0) + 2
        preceding_flags = self._by_last_two[utf8[candidates - 2], utf8[candidates - 1]]
        is_split = np.zeros(len(utf8) + 1, bool)
        is_split[candidates] = preceding_flags & self._by_next[utf8[candidates]]
        return is_split


def _extract_token_ids(encodings: list) -> RaggedArray:
    ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), "<u4")
    return RaggedArray(ids, lengths_to_bounds([len(enc) for enc in encodings]))
