"""Word- and byte-level text utilities for Spark columns and for Arrow arrays on executors."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20


def word_count(text_col: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning zero for null text."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def has_min_words(text_col: str, min_words: int) -> Column:
    """Check whether a text has at least ``min_words`` words, without scanning past them."""
    return F.col(text_col).rlike(
        rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{min_words}}}+"
    )


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Mapping[str, Sequence]],
    schema: str,
    keep: Iterable[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole texts on the executors, treating nulls as empty strings.

    ``func`` returns the columns of ``schema`` by name, with one value per text. To emit any other number of rows per
    text, it also returns ``origin``, the index in the slice of each output row's source text. The result starts with
    the passthrough columns in ``keep`` (all by default), excluding any that ``schema`` also defines.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)
    keep_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in computed_schema.names
    ]
    input_cols = list(dict.fromkeys([*keep_cols, text_col]))
    input_df = df.select(
        *(
            F.col(_quote_identifier(name)).alias(f"_{i}")
            for i, name in enumerate(input_cols)
        )
    )
    text_index = input_cols.index(text_col)
    num_keep_cols = len(keep_cols)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, text_index, slice_bytes):
            result = func(texts)
            passthrough = batch.select(range(num_keep_cols))
            if "origin" in result:
                passthrough = passthrough.take(pa.array(result["origin"], pa.int64()))
            computed = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough.columns + computed,
                passthrough.schema.names + arrow_schema.names,
            )

    output_schema = StructType(
        [*input_df.schema.fields[:num_keep_cols], *computed_schema]
    ).toNullable()
    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *keep_cols, *computed_schema.names
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: int | str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Split batches at row boundaries into slices of about ``slice_bytes`` of text, to bound task working memory."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        slice_ids = segment_offsets(pc.binary_length(texts).to_numpy()) // slice_bytes
        bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield batch[start:end], texts[start:end]
        # Python workers are reused across tasks and would otherwise retain peak memory that the executor needs.
        pa.default_memory_pool().release_unused()


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, for consecutive segments with the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, segment_offsets(lengths)[is_nonempty], dtype=dtype
    )
    return sums


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a slice's concatenated UTF-8 bytes, and each text's byte length."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def byte_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte trigrams of the ASCII-lowercased texts as integers, and the trigram count per text."""
    data, lengths = utf8_bytes(pc.ascii_lower(texts))
    padded = np.concatenate([data, np.zeros(2, np.uint8)], dtype=np.uint32)
    trigrams = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    is_complete = np.ones(len(data), bool)
    ends = np.cumsum(lengths)
    for offset in (1, 2):
        is_complete[ends[lengths >= offset] - offset] = False
    return trigrams[is_complete], np.maximum(lengths - 2, 0)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order, with the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace, consistent with ``word_count``."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    counts = segment_sums(is_word, pc.list_value_length(word_lists).to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], counts
    )
