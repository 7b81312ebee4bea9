"""Text utilities for Spark tasks: size-bounded batching, vectorised word tokenization and hashing."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 2 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return np.split(values, np.cumsum(self.counts)[:-1])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.counts))


def count_words(text: Column | str) -> Column:
    """Count the words in a text without a Python UDF, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split ``texts`` on whitespace and dictionary-encode the words so each is processed once per batch."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    codes = encoded.indices.to_numpy()[is_word].astype(np.int64)
    return TokenizedBatch(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to a NumPy object array of UTF-8 ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def sliding_windows(text: bytes, width: int, dtype: str | None = None) -> np.ndarray:
    """Return a view of the ``width``-byte window at every position, as byte strings or the given ``dtype``."""
    return np.ndarray(len(text) - width + 1, dtype or f"S{width}", text, strides=(1,))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit values into one hash."""
    mixed = first * HASH_MULTIPLIERS[0] + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield batches of whole texts, about ``BATCH_BYTES`` each, with their offsets. Nulls become empty strings."""
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // BATCH_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, texts[start:end]


def make_text_udf(
    batch_fn: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to size-bounded batches of texts, with nulls as empty strings.

    ``batch_fn`` returns one value per text, or one such sequence per field if ``return_type`` is a struct.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values: Sequence) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        columns = [
            pa.array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            to_arrow_array(batch_fn(batch)) for _, batch in iter_text_batches(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply_in_batches, spark_type)
