"""Tokenize whole documents and split their token ids into chunks that fit a training sequence."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from karvan.errors import ConfigurationError
from karvan.llm.texts import (
    map_texts,
    segment_ids,
    segment_offsets,
    segment_sums,
    utf8_bytes,
)

MAX_CACHED_WORDS = 1_000_000

_SLICE_BYTES = 4 << 20
_TEXTS_PER_CALL = 256
_PIECE_COLUMNS = "start long, length long, doc_tokens long, ids binary"
_WORDS_PER_STRING = 64
_ID_LISTS = pa.large_list(pa.uint32())
# A control character, and its symbol in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_SYMBOL = "\x01", "\u0101"
_WORD_OPTIONS = ("ignore_merges", "end_of_word_suffix", "continuing_subword_prefix")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int = 0,
    id_bytes: int = 4,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``, and ``ids`` as
    unsigned little-endian integers of ``id_bytes`` each. ``tokenizer_path`` points to a ``tokenizers`` file, whose
    contents are shipped with the tasks. The ids match the tokenizer's own output, so a special token's string in a
    text is encoded as that token. With ``special_as_text``, such strings are encoded as ordinary text.

    A null or empty text produces one chunk containing only ``eos_id``, invalid UTF-8 becomes replacement characters,
    and long texts are never truncated. Duplicate rows and rows with a null ``doc_id`` are processed normally. No other
    column is read, and empty input produces no chunks.
    """
    encoder = _Encoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), special_as_text
    )
    max_id = max(eos_id, Tokenizer.from_str(encoder.definition).get_vocab_size() - 1)
    if max_tokens < 1 or id_bytes not in (2, 4) or max_id >= 256**id_bytes:
        raise ConfigurationError(
            f"Can't make pieces of {max_tokens} ids up to {max_id} in {id_bytes} bytes each"
        )

    def build_chunks(texts: pa.Array) -> dict:
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype(f"<u{id_bytes}")
        doc_tokens = counts + 1
        chunk_counts = -(-doc_tokens // max_tokens)
        origin = segment_ids(chunk_counts)
        start = (
            np.arange(len(origin)) - segment_offsets(chunk_counts)[origin]
        ) * max_tokens
        length = np.minimum(doc_tokens[origin] - start, max_tokens)
        blobs = _split_bytes(ids, segment_offsets(length) * id_bytes).cast(pa.binary())
        return {
            "origin": origin,
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[origin],
            "ids": blobs,
        }

    valid_utf8_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_texts(
        valid_utf8_df, "text", build_chunks, _PIECE_COLUMNS, ["doc_id"], _SLICE_BYTES
    )


def _split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = np.append(starts, data.nbytes)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class _Encoder:
    """A per-task tokenizer wrapper. Caches token ids per word if the tokenizer never merges across words."""

    def __init__(self, definition: str, special_as_text: bool):
        self.definition = definition
        self._special_as_text = special_as_text
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer | None:
        """The tokenizer without regex splitting, if it is a plain byte-level BPE that never merges the separator."""
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_bpe = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and (
                pre_tokenizer.use_regex,
                pre_tokenizer.add_prefix_space,
                tokenizer.normalizer,
            )
            == (True, False, None)
            and isinstance(tokenizer.model, models.BPE)
            and not any(getattr(tokenizer.model, option) for option in _WORD_OPTIONS)
            and [token for token in tokenizer.get_vocab() if _SEPARATOR_SYMBOL in token]
            == [_SEPARATOR_SYMBOL]
        )
        merger = Tokenizer(tokenizer.model)
        merger.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return merger if is_plain_bpe else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count per text."""
        if not self._merger:
            ids = _encode_texts(self._tokenizer, texts)
        elif (is_plain := self._lacks_added_tokens(texts)).all():
            ids = self._word_by_word(texts)
        else:
            # An added token changes how the text around it is split, so fall back to encoding such texts whole.
            fallback_ids = _encode_texts(self._tokenizer, texts.filter(~is_plain))
            ids = _merge_by_mask(
                is_plain, self._word_by_word(texts.filter(is_plain)), fallback_ids
            )
        return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()

    def _lacks_added_tokens(self, texts: pa.Array) -> np.ndarray:
        pattern = "|".join(
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        has_added_token = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        return ~has_added_token if pattern else np.ones(len(texts), bool)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_counts = _pretokenize(texts)
        encoded = words.dictionary_encode()
        ids = self._remembered(encoded.dictionary).take(encoded.indices)
        token_counts = segment_sums(pc.list_value_length(ids).to_numpy(), word_counts)
        return pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(token_counts)), ids.flatten()
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LISTS
        )

    def _remembered(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        num_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = merged.dictionary
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._new_ids(self._words[num_cached:].cast(pa.large_string())),
            ]
        )
        return self._word_ids.take(merged.indices[num_cached:])

    def _new_ids(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Alphabetic words need no pre-tokenization, so they are batched into joined strings."""
        is_alpha = pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        alpha = words.filter(is_alpha)
        batches = pa.LargeListArray.from_arrays(
            [*range(0, len(alpha), _WORDS_PER_STRING), len(alpha)], alpha
        )
        batch_ids = _encode_texts(
            self._merger,
            pc.binary_join(batches, pa.scalar(_SEPARATOR, pa.large_string())),
        )
        separator_id = self._merger.token_to_id(_SEPARATOR_SYMBOL)
        ids = np.insert(
            batch_ids.flatten().to_numpy(),
            batch_ids.offsets.to_numpy()[1:],
            separator_id,
        )
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(alpha))
        alpha_ids = pa.LargeListArray.from_arrays(
            np.append(0, ends), ids[ids != separator_id]
        )
        return _merge_by_mask(
            is_alpha, alpha_ids, _encode_texts(self._tokenizer, words.filter(~is_alpha))
        )


def _merge_by_mask(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave two arrays, taking from ``first`` where ``mask`` is true and from ``second`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    id_batches = [pa.array([], _ID_LISTS)]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_batches.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(id_batches)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where the byte-level pre-tokenizer always does: before a word's leading space or trailing comma/period."""
    data, lengths = utf8_bytes(texts)
    before, after = data[:-1], data[1:]
    is_start = np.append(before == ord(" "), False)[: len(data)]
    is_start[:-1] &= after > ord(" ")
    for lead_byte in _SPACE_LEAD_BYTES:
        is_start[:-1] &= after != lead_byte
    is_start[1:] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    is_start[segment_offsets(lengths)[lengths > 0]] = True
    starts = np.flatnonzero(is_start)
    return _split_bytes(data, starts), np.diff(
        np.searchsorted(starts, np.cumsum(lengths)), prepend=0
    )
