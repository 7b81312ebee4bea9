"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013), for one block of keys.

Each node branches on one byte and stores its children in the smallest of four layouts that fits
them. Path compression merges any path with no branch or terminating key into the node below it.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable
from typing import TypeVar

Summary = TypeVar("Summary")


class SortedLayout:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel sorted array of key bytes."""

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self._bytes = bytearray()
        self._nodes = []

    def __len__(self) -> int:
        return len(self._nodes)

    def get(self, byte: int) -> "Node | None":
        index = self._bytes.find(byte)
        return self._nodes[index] if index >= 0 else None

    def put(self, byte: int, node: "Node") -> None:
        index = bisect_left(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._nodes.insert(index, node)

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return zip(self._bytes, self._nodes)

    def larger(self) -> "SortedLayout | IndexedLayout":
        return SortedLayout(16) if self.capacity == 4 else IndexedLayout()


class IndexedLayout:
    """Node48 layout: up to 48 children, with a lookup table from key byte to 1-based slot."""

    capacity = 48

    def __init__(self):
        self._slots, self._nodes = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self._nodes) - 1

    def get(self, byte: int) -> "Node | None":
        return self._nodes[self._slots[byte]]

    def put(self, byte: int, node: "Node") -> None:
        self._slots[byte] = len(self._nodes)
        self._nodes.append(node)

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return (
            (byte, self._nodes[slot]) for byte, slot in enumerate(self._slots) if slot
        )

    def larger(self) -> "DirectLayout":
        return DirectLayout()


class DirectLayout:
    """Node256 layout: one child slot per byte value."""

    capacity = 256

    def __init__(self):
        self._nodes = [None] * self.capacity

    def __len__(self) -> int:
        return self.capacity - self._nodes.count(None)

    def get(self, byte: int) -> "Node | None":
        return self._nodes[byte]

    def put(self, byte: int, node: "Node") -> None:
        self._nodes[byte] = node

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return ((byte, node) for byte, node in enumerate(self._nodes) if node)


class Node:
    """A tree node for the prefix ``key[:depth]``. ``value`` is set if a key ends at this node."""

    def __init__(self, key: bytes, depth: int, value: object = None):
        self.key = key
        self.depth = depth
        self.value = value
        self.children = SortedLayout()

    def adopt(self, child: "Node") -> None:
        """Add a child, first growing to a larger layout if the current one is full."""
        if len(self.children) == self.children.capacity:
            old_layout, self.children = self.children, self.children.larger()
            for byte, sibling in old_layout.items():
                self.children.put(byte, sibling)
        self.children.put(child.key[self.depth], child)

    def split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving this node's value and children to a single new child."""
        child = Node(self.key, self.depth, self.value)
        child.children, self.children = self.children, child.children
        self.depth, self.value = depth, None
        self.adopt(child)


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (diff_bits.bit_length() + 7) // 8


class RadixTree:
    """Maps byte strings to non-None values. A key may be a prefix of another key."""

    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: object) -> None:
        """Insert ``key`` with ``value``, overwriting any existing value."""
        node, matched = self.root, 0
        while True:
            matched += common_prefix_length(
                key[matched : node.depth], node.key[matched : node.depth]
            )
            if matched < node.depth:
                node.split(matched)
            if matched == len(key):
                node.value = value
                return
            child = node.children.get(key[matched])
            if child is None:
                node.adopt(Node(key, len(key), value))
                return
            node = child

    def fold(self, summarise: Callable[[Node, int, list[Summary]], Summary]) -> Summary:
        """Fold the tree bottom-up. The traversal is iterative, so it handles any depth.

        ``summarise`` gets a node, its parent's depth (-1 at the root), and its children's summaries in key order.
        """
        stack, preorder = [(self.root, -1)], []
        while stack:
            node, parent_depth = stack.pop()
            children = [(child, node.depth) for _, child in node.children.items()]
            preorder.append((node, parent_depth, len(children)))
            stack += children
        summaries: list[Summary] = []
        for node, parent_depth, num_children in reversed(preorder):
            start = len(summaries) - num_children
            summaries[start:] = [summarise(node, parent_depth, summaries[start:])]
        return summaries[0]
