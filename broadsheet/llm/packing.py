"""Pack document chunks into training sequences using bounded-space online best-fit bin packing.

A packer keeps a bounded number of bins open (Csirik and Johnson, 2001). Each chunk goes to the open
bin it fits most tightly, and the fullest bin is closed when the limit would be exceeded. Spark
distributes the chunks evenly across many packers, so memory is bounded regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from broadsheet.llm.tokens import EOS_TOKEN_ID, SEQUENCE_LENGTH, tokenize_documents
from broadsheet.session import materialize_to_parquet

MAX_OPEN_BINS = 4096
DOCUMENTS_PER_PACKER = 16_384


class BestFitPacker:
    """Bin packer that indexes open bins by free space. Bit f of a bitmask is set if some bin has f tokens free."""

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._open_bins = max_open_bins
        self._by_space: list[list[int]] = [[] for _ in range(capacity)]
        self._spaces = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its bin ID and its offset within that bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have from 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if self._open == self._open_bins:
                self._take(_lowest_set_bit(self._spaces))
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the same rows in batches of ``batch_size``. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def pack_chunks(
    chunks: DataFrame,
    num_packers: int,
    sequence_length: int = SEQUENCE_LENGTH,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Each packer reads chunks in hash order, in batches of ``max_open_bins``, and packs each batch
    longest first. That order depends only on the rows, so a retried task produces the same
    packing. Other columns are preserved; existing placements are overwritten.
    """
    if max_open_bins < 1:
        raise ValueError("open_bins must be at least 1")
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, max_open_bins)
        for batch in _rebatch(batches, max_open_bins):
            batch = batch.sort_by([("length", "descending")])
            placements = np.array(
                [packer.place(length) for length in batch["length"].to_numpy().tolist()]
            )
            sequence_ids = (TaskContext.get().partitionId() << 32) + placements[:, 0]
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(placements[:, 1]))

    partitioned_chunks = chunks.repartition(num_packers).sortWithinPartitions(
        F.xxhash64(*chunks.columns), "doc_id", "piece"
    )
    placement_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return partitioned_chunks.mapInArrow(
        pack_partition, StructType([*chunks.schema, *placement_fields])
    )


def compute_num_packers(documents: DataFrame) -> int:
    """Compute the number of packers from the document count, since each document has at most one partial chunk."""
    return documents.count() // DOCUMENTS_PER_PACKER + 1


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Return the chunks from ``tokenize_documents``, with their token ``ids`` and their placement in a sequence.

    A null or empty text gives a one-token chunk. Duplicate rows are each packed, and empty input
    gives no chunks. A full-length chunk forms its own sequence, with a negative ID, so most of a
    long text is never shuffled.
    """
    standalone_placement = {
        "sequence_id": -1 - F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    chunks = materialize_to_parquet(
        tokenize_documents(
            documents, tokenizer, sequence_length, eos_token_id
        ).withColumns(standalone_placement)
    )
    full_chunks = chunks.filter(F.col("length") == sequence_length)
    partial_chunks = chunks.filter(F.col("length") < sequence_length)
    return pack_chunks(
        partial_chunks, compute_num_packers(documents), sequence_length, max_open_bins
    ).union(full_chunks)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, its ``length``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("length")
    )
    return grouped_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
