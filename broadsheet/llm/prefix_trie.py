"""Build a trie of conversation turns to measure how much training text prefix deduplication can save.

A turn id is a fixed-width big-endian number, and a conversation's key is its concatenated turn ids.
Keys therefore sort like turn sequences, and each trie node is a prefix ending on an id boundary.

1. Duplicate keys are aggregated, range-partitioned, sorted and split into blocks of bounded size.
   A hot prefix, such as one shared by a third of all conversations, thus spans many blocks.
2. Each block is loaded into an adaptive radix tree, which emits a node at every turn-aligned byte depth.
3. Only nodes on the paths to a block's first and last keys can extend into an adjacent block. Each
   block emits partial aggregates for those, which are then merged. All other nodes are already final.

Very long conversations are split into chunks with one key each, so no task holds one in full. Every
key therefore starts with a base id: the id of the node it continues from, usually the root.
Each turn is shuffled as 24 bytes instead of its text. Ids are SHA-256 hashes truncated to 128 bits.

Edge cases: a null role or text is treated as empty, and a text of any length is one turn. Turns are
ordered by ``turn`` (nulls first), then by role and text. A duplicate row counts as an extra turn. Rows
with a null ``conv_id`` are dropped. With no conversations there are no nodes, not even the root.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.functions.text import fingerprint
from broadsheet.llm.radix_tree import Node, RadixTree, common_prefix_length
from broadsheet.llm.texts import as_bytes, count_words
from broadsheet.operators.joins import (
    join_null_safe,
    broadcast_if_small,
    split_hot_keys,
)
from broadsheet.operators.ordering import SLICE_COLUMN, sort_into_slices, with_positions
from broadsheet.session import materialize_to_parquet

ID_BYTES = 16
ROOT_ID = bytes(ID_BYTES)
TURNS_PER_BLOCK = 50_000
TURNS_PER_CHUNK = 10_000
DIGESTS_PER_BATCH = 10_000

SUBTREE_COLUMNS = ("n_ends", "n_children", "n_leaves", "saved_tokens")
SUM_COLUMNS = ("n_convs", *SUBTREE_COLUMNS)
NODE_COLUMNS = (
    "node_id",
    "parent_id",
    "conv_id",
    "parent_conv_id",
    "depth",
    "words",
    *SUM_COLUMNS,
)
PARTIAL_NODE_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name in ("node_id", "parent_id") else pa.int64())
        for name in NODE_COLUMNS
    ]
    + [("is_part", pa.bool_())]
)


class Trie(NamedTuple):
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to the ``node_id`` of its last turn.

    A node represents the conversations sharing a prefix of ``depth`` turns. ``conv_id`` is their
    minimum id and can be used to look up those turns. ``words`` is the last turn's word count, and
    ``n_ends`` is the number of conversations ending at the node. ``n_leaves`` and ``saved_tokens`` are
    totals over the node and its descendants; each node saves ``words * (n_convs - 1)``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
    chunk_turns: int = TURNS_PER_CHUNK,
) -> Trie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` may include conversations with no turns, which belong only to the root.
    """
    chunks = _with_base_node_ids(
        materialize_to_parquet(
            _chunk_conversations(_turns_to_steps(turns), conv_ids, chunk_turns)
        )
    )
    nodes = _nodes(_with_continuation_stats(chunks, block_turns), block_turns)
    endings = chunks.filter(~F.col("goes_on")).select(
        "conv_id", _last_node_id().alias("node_id")
    )
    # Drop the base nodes of later chunks: each is already emitted as the previous chunk's last node.
    return Trie(nodes.filter(F.isnotnull("parent_id") | (F.col("depth") == 0)), endings)


def _turns_to_steps(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id`` and a ``step`` struct of its sort keys, ``id`` and word count."""
    key_cols = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    cleaned_df = turns.select(
        *key_cols,
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    # Only shuffle the text of turns with a duplicate turn number, where it is needed as a tiebreaker.
    duplicate_keys = broadcast_if_small(
        cleaned_df.groupBy("conv_id", "turn").count().filter(F.col("count") > 1)
    )
    step = F.struct(
        "turn",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
        F.substring(fingerprint("role", "text"), 1, ID_BYTES).alias("id"),
        count_words("text").alias("words"),
    )
    joined_df = join_null_safe(
        cleaned_df.dropna(subset="conv_id"), duplicate_keys, ["conv_id", "turn"], "left"
    )
    return joined_df.select("conv_id", step.alias("step"))


def _chunk_conversations(
    steps: DataFrame, conv_ids: DataFrame | None, size: int
) -> DataFrame:
    """Group turns into chunks of up to ``size`` at offset ``start``. Full chunks have a successor (``goes_on``)."""
    short_df, long_df = split_hot_keys(steps, ["conv_id"], size - 1)
    if conv_ids is not None:
        short_df = short_df.unionByName(
            conv_ids.select(F.col("conv_id").cast("long")).dropna(),
            allowMissingColumns=True,
        )
    chunked_df = short_df.withColumn("start", F.lit(0).cast("long"))
    if long_df is not None:
        numbered_df = with_positions(long_df, ["step"], ["conv_id"])
        position = F.col("position")
        chunk_starts = numbered_df.filter(position % size == 0).select(
            "conv_id", F.lit(None), position
        )
        chunked_df = chunked_df.union(
            numbered_df.select("conv_id", "step", position - 1 - (position - 1) % size)
        ).union(chunk_starts)
    grouped_df = chunked_df.groupBy("conv_id", "start").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    ids = F.unhex(F.array_join(F.transform("steps.id", F.hex), "")).alias("ids")
    return grouped_df.select(
        "conv_id",
        "start",
        ids,
        "steps.words",
        (F.size("steps") == size).alias("goes_on"),
    )


def _node_id(base: bytes, digest: bytes) -> bytes:
    """Return the id of the node reached from ``base`` by the turn sequence with this digest."""
    return hashlib.sha256(base + digest).digest()[:ID_BYTES]


def _last_node_id() -> Column:
    """Return a column expression for the id of a chunk's last node, matching ``_node_id``."""
    node_id = F.substring(
        fingerprint(F.concat("base", fingerprint("ids"))), 1, ID_BYTES
    )
    return F.when(F.size("words") > 0, node_id).otherwise(F.col("base"))


def _with_base_node_ids(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``base`` node id, computed as a hash chain over its conversation's chunk digests."""

    @F.arrow_udf("array<binary>")
    def chain_digests(digests: pa.Array) -> pa.Array:
        chains = [
            list(accumulate(conv_digests, _node_id, initial=ROOT_ID))[1:]
            for conv_digests in digests.to_pylist()
        ]
        return pa.array(chains, pa.list_(pa.binary()))

    first_chunks = chunks.filter("start = 0").withColumn("base", F.lit(ROOT_ID))
    later_chunks = chunks.filter("start > 0")
    if later_chunks.isEmpty():
        return first_chunks
    link = F.struct(
        (F.col("start") + F.size("words")).alias("start"),
        fingerprint("ids").alias("digest"),
    )
    links = (
        chunks.filter("goes_on")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(link)).alias("links"))
    )
    chains = links.select(
        "conv_id", "links.start", chain_digests("links.digest").alias("base")
    )
    bases = chains.select("conv_id", F.inline(F.arrays_zip("start", "base")))
    return first_chunks.unionByName(
        materialize_to_parquet(later_chunks.join(bases, ["conv_id", "start"]))
    )


def _with_continuation_stats(chunks: DataFrame, block_turns: int) -> DataFrame:
    """Add ``below`` to each non-final chunk: the subtree stats of its last node across all later chunks.

    The later chunks are first aggregated on their own. Each base node's stats are then rolled up
    along the conversation with its minimum ``conv_id``, which passes through all its ancestor bases.
    """
    zero_stats = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in SUBTREE_COLUMNS)
    )
    initial_df = chunks.withColumn("below", F.when(F.col("goes_on"), zero_stats))
    later_chunks = initial_df.filter("start > 0")
    if later_chunks.isEmpty():
        return initial_df
    base_nodes = _nodes(later_chunks, block_turns).filter(F.isnull("parent_id"))
    base_stats = base_nodes.select(
        F.col("node_id").alias("base"),
        F.col("conv_id").alias("carrier"),
        *SUBTREE_COLUMNS,
    )
    stat_cols = {
        name: F.when(F.col("conv_id") == F.col("carrier"), F.col(name))
        for name in SUBTREE_COLUMNS
    }
    rollup_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    stat_cols |= {
        name: F.sum(stat_cols[name]).over(rollup_window)
        for name in ("n_leaves", "saved_tokens")
    }
    chunk_stats = join_null_safe(
        later_chunks.select("conv_id", "start", "base"), base_stats, ["base"]
    ).withColumns(stat_cols)
    subtree_stats = F.struct(
        *(F.sum(name).alias(name) for name in SUBTREE_COLUMNS)
    ).alias("below")
    totals = chunk_stats.groupBy(F.col("base").alias("last")).agg(subtree_stats)
    full_chunks = join_null_safe(
        chunks.filter("goes_on").withColumn("last", _last_node_id()), totals, ["last"]
    ).drop("last")
    return initial_df.filter(~F.col("goes_on")).unionByName(
        materialize_to_parquet(full_chunks)
    )


def _nodes(chunks: DataFrame, block_turns: int) -> DataFrame:
    """Build the trie nodes for all chunks, including their base nodes, which have a null parent."""
    grouped = chunks.groupBy(
        F.concat("base", "ids").alias("key"), "start", "words", "below"
    )
    sliced_df = sort_into_slices(
        grouped.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
        ["key"],
    )
    boundary_lengths = _compute_boundary_prefix_lengths(sliced_df)

    def emit_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_block_nodes(*block)
            for block in _blocks(batches, boundary_lengths, block_turns)
        )

    return _merge_partial_nodes(
        materialize_to_parquet(
            sliced_df.mapInArrow(emit_nodes, from_arrow_schema(PARTIAL_NODE_SCHEMA))
        )
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Count the leading ids shared by two distinct keys, stopping where the shorter ends. ``b`` may be null."""
    starts = F.sequence(F.lit(1), F.length(a) + 1, F.lit(ID_BYTES))
    matches = F.transform(
        starts,
        lambda pos: F.substring(a, pos, ID_BYTES).eqNullSafe(
            F.substring(b, pos, ID_BYTES)
        ),
    )
    return F.array_position(matches, False) - 1


def _compute_boundary_prefix_lengths(sliced_df: DataFrame) -> dict[int, list[int]]:
    """Count the leading ids that each slice's first and last keys share with the previous and next slices."""
    bounds = sliced_df.groupBy(SLICE_COLUMN).agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    )
    window = Window.orderBy(SLICE_COLUMN)
    bounds = bounds.withColumns(
        {"before": F.lag("last").over(window), "after": F.lead("first").over(window)}
    )
    length_cols = [
        _common_prefix_length(F.col("first"), F.col("before")),
        _common_prefix_length(F.col("last"), F.col("after")),
    ]
    return {
        slice_id: lengths
        for slice_id, *lengths in bounds.select(SLICE_COLUMN, *length_cols).collect()
    }


def _blocks(
    batches: Iterator[pa.RecordBatch],
    boundary_lengths: dict[int, list[int]],
    block_turns: int,
) -> Iterator[tuple[pa.RecordBatch, int, int]]:
    """Split a slice into blocks, yielding each with the number of ids it shares with the previous and next keys."""
    pending_block = prev_prefix_len = None
    for batch in batches:
        cumulative_turns = np.cumsum(
            pc.binary_length(batch["key"]).to_numpy() // ID_BYTES + 1
        )
        starts = np.flatnonzero(
            np.diff(cumulative_turns // block_turns, prepend=-1)
        ).tolist()
        for block in (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        ):
            if pending_block is None:
                prefix_len = boundary_lengths[block[SLICE_COLUMN][0].as_py()][0]
            else:
                prefix_len = (
                    common_prefix_length(
                        pending_block["key"][-1].as_py(), block["key"][0].as_py()
                    )
                    // ID_BYTES
                )
                yield pending_block, prev_prefix_len, prefix_len
            pending_block, prev_prefix_len = block, prefix_len
    if pending_block is not None:
        yield pending_block, prev_prefix_len, boundary_lengths[
            pending_block[SLICE_COLUMN][0].as_py()
        ][1]


class _Subtree(NamedTuple):
    """Stats that a block's keys ``first`` to ``last`` contribute to the parent node, whose child rows are ``tops``."""

    first: int
    last: int
    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    tops: list[dict]


def _merged(subtrees: list[_Subtree]) -> _Subtree:
    if len(subtrees) == 1:
        return subtrees[0]
    first_indices, last_indices, conv_ids, *counts, child_rows = zip(*subtrees)
    return _Subtree(
        first_indices[0],
        last_indices[-1],
        min(conv_ids),
        *map(sum, counts),
        [row for rows in child_rows for row in rows],
    )


def _build_block_nodes(
    block: pa.RecordBatch, prev_prefix_len: int, next_prefix_len: int
) -> pa.RecordBatch:
    """Build the nodes for a block of sorted keys, with partial aggregates for nodes shared with adjacent blocks.

    Once-per-node contributions, such as to the parent's child count, come from the first block containing the node.
    """
    keys = as_bytes(block["key"])
    names = ("conv_id", "n_convs", "start", "words", "below")
    conv_ids, conv_counts, starts, word_counts, continuations = (
        block[name].to_pylist() for name in names
    )
    tree, rows = RadixTree(), []
    for key_idx, key in enumerate(keys):
        tree.insert(key, key_idx)

    @lru_cache(maxsize=None)
    def get_node_ids(key_idx: int) -> list[bytes | None]:
        """Return the node ids along a key's path, indexed by prefix length in ids."""
        key, hasher = keys[key_idx], hashlib.sha256()
        ids = [None, key[:ID_BYTES]]
        for offset in range(ID_BYTES, len(key), ID_BYTES):
            hasher.update(key[offset : offset + ID_BYTES])
            ids.append(_node_id(ids[1], hasher.digest()))
        return ids

    def make_terminal_subtree(key_idx: int, has_children: bool) -> _Subtree:
        is_leaf = not has_children and (
            key_idx < len(keys) - 1 or len(keys[key_idx]) > next_prefix_len * ID_BYTES
        )
        stats = continuations[key_idx] or dict(
            zip(SUBTREE_COLUMNS, (conv_counts[key_idx], 0, int(is_leaf), 0))
        )
        return _Subtree(
            key_idx, key_idx, conv_ids[key_idx], conv_counts[key_idx], **stats, tops=[]
        )

    def aggregate_subtree(
        node: Node, parent_depth: int, children: list[_Subtree]
    ) -> _Subtree:
        terminal = (
            []
            if node.value is None
            else [make_terminal_subtree(node.value, bool(children))]
        )
        (
            first,
            last,
            conv_id,
            n_convs,
            n_ends,
            n_children,
            n_leaves,
            saved_tokens,
            child_rows,
        ) = _merged(terminal + children)
        prev_overlap = prev_prefix_len * (first == 0)
        next_overlap = next_prefix_len * (last == len(keys) - 1)
        for prefix_len in range(
            node.depth // ID_BYTES, max(parent_depth, 0) // ID_BYTES, -1
        ):
            is_owner = prefix_len > prev_overlap
            is_partial = prefix_len <= max(prev_overlap, next_overlap)
            n_words = word_counts[first][prefix_len - 2] if prefix_len > 1 else 0
            ids = get_node_ids(first)
            saved_tokens += (n_convs - is_owner) * n_words
            for child_row in () if is_partial else child_rows:
                child_row["parent_conv_id"] = conv_id
            node_fields = (
                ids[prefix_len],
                ids[prefix_len - 1],
                conv_id,
                None,
                starts[first] + prefix_len - 1,
                n_words,
            )
            rows.append(
                dict(
                    zip(
                        PARTIAL_NODE_SCHEMA.names,
                        (
                            *node_fields,
                            n_convs,
                            n_ends,
                            n_children,
                            n_leaves,
                            saved_tokens,
                            is_partial,
                        ),
                    )
                )
            )
            n_ends = 0
            n_children = int(is_owner)
            child_rows = rows[-1:]
        return _Subtree(
            first,
            last,
            conv_id,
            n_convs,
            n_ends,
            n_children,
            n_leaves,
            saved_tokens,
            child_rows,
        )

    tree.fold(aggregate_subtree)
    return pa.RecordBatch.from_pylist(rows, PARTIAL_NODE_SCHEMA)


def _merge_partial_nodes(block_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that span blocks, and fill in their children's ``parent_conv_id``."""
    partials = block_nodes.filter("is_part").groupBy(
        "node_id", "parent_id", "depth", "words"
    )
    merged_df = materialize_to_parquet(
        partials.agg(
            F.min("conv_id").alias("conv_id"), *(F.sum(n).alias(n) for n in SUM_COLUMNS)
        )
    )
    parents = merged_df.select(
        F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id")
    )
    complete_df = block_nodes.filter(~F.col("is_part"))
    has_parent = F.col("parent_conv_id").isNotNull()
    unresolved_df = (
        complete_df.filter(~has_parent).select(merged_df.columns).union(merged_df)
    )
    resolved_df = join_null_safe(
        unresolved_df, broadcast_if_small(parents.distinct()), ["parent_id"], "left"
    )
    return complete_df.filter(has_parent).select(*NODE_COLUMNS).unionByName(resolved_df)


def compute_shared_prefix_stats(trie: Trie) -> DataFrame:
    """Compute shared-prefix stats for each ``conv_id``, so that training can count every distinct turn once.

    Of a conversation's ``n_turns``, the first ``n_shared`` are also a prefix of a conversation with a
    smaller id and can be masked; ``new_words`` counts the words in the rest. Alternatively, train only
    on ``is_maximal`` conversations: those that are not a prefix of a longer one, keeping the smallest
    id among duplicates. Together they cover every node. To handle skew, the join for a node at which
    many conversations end is spread over several tasks.
    """
    nodes = trie.nodes
    nodes_by_conv = nodes.filter(F.col("depth") > 0).groupBy("conv_id")
    new_turn_stats = nodes_by_conv.agg(
        F.count("*").alias("n_new"), F.sum("words").alias("new_words")
    )
    terminal_nodes = nodes.filter(F.col("n_ends") > 0).select(
        "node_id", "depth", "n_children", F.col("conv_id").alias("first")
    )
    joined_df = (
        join_null_safe(trie.endings, terminal_nodes, ["node_id"])
        .join(new_turn_stats, "conv_id", "left")
        .fillna(0, ["n_new", "new_words"])
    )
    return joined_df.select(
        "conv_id",
        F.col("depth").alias("n_turns"),
        (F.col("depth") - F.col("n_new")).alias("n_shared"),
        "new_words",
        ((F.col("n_children") == 0) & (F.col("conv_id") == F.col("first"))).alias(
            "is_maximal"
        ),
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each terminal ``node_id`` from its ascending, comma-separated conversation ids.

    Ids are range-partitioned, then sorted and serialized across tasks. SHA-256 is sequential, so a
    single task then streams a node's id chunks in order, holding at most one batch in memory.
    """

    def serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["node_id"])
            offsets = np.append(0, runs.run_ends.to_numpy())
            id_strings = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string())),
                ",",
            )
            yield pa.record_batch(
                [runs.values, batch["conv_id"].take(offsets[:-1]), id_strings],
                [*sort_cols, "ids"],
            )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        id_chunks = (
            pair
            for batch in batches
            for pair in zip(as_bytes(batch["node_id"]), as_bytes(batch["ids"]))
        )
        for node_id, node_chunks in groupby(id_chunks, itemgetter(0)):
            hasher = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                hasher.update(b"," + ids)
            yield {"node_id": node_id, "ends_sha256": hasher.hexdigest()}

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    sort_cols = ["node_id", "conv_id"]
    sorted_df = (
        endings.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    serialized_df = sorted_df.mapInArrow(
        serialize_ids, "node_id binary, conv_id long, ids string"
    ).repartition("node_id")
    return serialized_df.sortWithinPartitions(sort_cols).mapInArrow(
        iter_digest_batches, "node_id binary, ends_sha256 string"
    )
