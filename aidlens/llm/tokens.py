"""Encoding of texts as token ids, using a tokenizer file from the `tokenizers` library."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aidlens.errors import JobError
from aidlens.llm.ragged import Ragged
from aidlens.llm.words import hash_words, iter_slices, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Word cache size. There is no eviction, since frequent words are among the first ones seen.
REMEMBERED_WORDS = 750_000
WORDS_PER_CALL = 500
BYTES_PER_SLICE = 2 << 20
# Punctuation that can be split off the end of a word. Apostrophes are excluded because they may start a contraction.
_PUNCTUATION = string.punctuation.replace("'", "")
_LATIN = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Per-word encoding is enabled only if it gives the same ids for this text as encoding it whole.
_PROBE_TEXT = " It's  THE end,\tisn't it?\n\n'Twas 12.5%... Qué (e.g. x;y:z)!! "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `path`, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise JobError(
                f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


class EncodingConfig:
    """Settings for encoding documents in Spark tasks: the tokenizer and the `end_id` appended to every text.

    `dtype` is little-endian uint16 if every id fits, and little-endian uint32 otherwise.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, tokenizer_path: str | None = None
    ):
        definition = read_tokenizer(tokenizer_path)
        self.end_id = end_id
        self.dtype = (
            "<u2"
            if max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
            < 1 << 16
            else "<u4"
        )
        # Python workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield slices of the input batches, each with the token ids of its texts."""
        worker_cache = self._per_worker.value
        # Return the encoder to the cache only at the end, so a failed task cannot leave a partially updated one.
        encoder = worker_cache.pop("encoder", None) or Encoder(
            worker_cache["definition"]
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BYTES_PER_SLICE):
                ids = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(
                    ids.values.astype(self.dtype, copy=False),
                    ids.offsets[1:],
                    self.end_id,
                )
                yield batch[row_slice], Ragged.of_lengths(
                    terminated_ids, ids.lengths + 1
                )
        worker_cache["encoder"] = encoder


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    A tokenizer that marks word ends and drops whitespace encodes each word independently of its context, so each
    distinct word is encoded only once, which is several times faster. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._dtype = np.min_scalar_type(max(vocabulary.values()))
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN
        }
        self._known, self._known_ids = pa.array([""]), self._encode_each([""])
        self._sorted_hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{_PROBE_TEXT} {_LATIN} {added_tokens} {added_tokens.swapcase()}"
        self._by_word = bool(suffix) and np.array_equal(
            self._encode_by_word(pa.array([probe])).values,
            self._encode_each([probe]).values,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        """Encode per word, reusing the ids of `word` for `Word`, `word,` and `word.`; other forms are encoded as is."""
        raw_words, distinct = split_words(texts.cast(pa.string()))
        is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(distinct, _PUNCTUATION))
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(distinct), "([a-zß-öø-ÿ])([[:punct:]])", r"\1 \2"
        )
        word_indices, words = split_words(pc.if_else(is_alpha, normalized, distinct))
        return raw_words.expand(word_indices.expand(self._look_up(words)))

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the token ids of distinct words, encoding only cache misses."""
        hashes = hash_words(Ragged.of_bytes(words, np.uint8))
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        cache_idx = self._places.take(
            np.searchsorted(self._sorted_hashes, hashes), mode="clip"
        )
        is_cached = np.asarray(pc.equal(self._known.take(cache_idx), words))
        new_words = words.filter(~is_cached)
        new_ids = self._encode_words(new_words)
        if len(self._known) < REMEMBERED_WORDS:
            insert_idx = np.searchsorted(self._sorted_hashes, hashes[~is_cached])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, insert_idx, hashes[~is_cached]
            )
            self._places = np.insert(
                self._places, insert_idx, len(self._known) + np.arange(len(new_words))
            )
            self._known = pa.concat_arrays([self._known, new_words])
            self._known_ids = Ragged.stack([self._known_ids, new_ids])
        return _restore_row_order(
            [self._known_ids.take(cache_idx[is_cached]), new_ids],
            [order[is_cached], order[~is_cached]],
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode each word with the fastest method that supports its characters."""
        is_latin = np.asarray(pc.equal(pc.utf8_ltrim(words, _LATIN), ""))
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        row_indices = [
            np.flatnonzero(mask) for mask in (is_latin, is_alpha & ~is_latin, ~is_alpha)
        ]
        chunks = [self._encode_each([])]
        for encode, indices in zip(
            (self._encode_latin, self._encode_joined, self._encode_each), row_indices
        ):
            chunks += map(
                encode,
                batched(
                    words.take(indices).to_numpy(zero_copy_only=False), WORDS_PER_CALL
                ),
            )
        return _restore_row_order(chunks, row_indices)

    def _encode_latin(self, words: tuple[str, ...]) -> Ragged:
        """Encode words directly with the tokenizer's model, since Latin letters can be normalised individually."""
        normalized = [
            word if word.isascii() else word.translate(self._spellings)
            for word in words
        ]
        (encoded,) = self._model_alone.encode_batch_fast(
            [normalized], is_pretokenized=True
        )
        return self._cut_at_word_ends(encoded.ids, words)

    def _encode_joined(self, words: tuple[str, ...]) -> Ragged:
        return self._cut_at_word_ends(
            self._encode_each([" ".join(words)]).values, words
        )

    def _cut_at_word_ends(
        self, ids: list[int] | np.ndarray, words: tuple[str, ...]
    ) -> Ragged:
        """Split `ids` at end-of-word tokens, one per alphabetic word; on a count mismatch, encode words separately."""
        ids = np.asarray(ids, self._dtype)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            Ragged(ids, np.concatenate([[0], ends]))
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: Iterable[str]) -> Ragged:
        rows = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(rows), self._dtype),
            [len(row) for row in rows],
        )


def _restore_row_order(chunks: list[Ragged], row_indices: list[np.ndarray]) -> Ragged:
    """Concatenate `chunks` and move each row to the position given in `row_indices`."""
    positions = np.concatenate(row_indices)
    inverse_permutation = np.empty_like(positions)
    inverse_permutation[positions] = np.arange(len(positions))
    return Ragged.stack(chunks).take(inverse_permutation)
