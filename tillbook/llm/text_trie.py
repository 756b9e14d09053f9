"""A compressed trie (radix tree) of the full texts that a single task holds in memory."""

from collections.abc import Iterator
from dataclasses import dataclass, field


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge label. It is terminal if ``rows`` is non-empty."""

    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    rows: list[int] = field(default_factory=list)
    least_id: int | None = None


class TextTrie:
    """A trie that stores each distinct text and each shared prefix only once."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    def insert(self, text: bytes, doc_id: int | None, row_index: int) -> None:
        """Record a row at its text's terminal node, tracking the minimum non-null id."""
        node, pos = self._root, 0
        while pos < len(text):
            child = node.children.get(text[pos])
            if child is None:
                child = _Node(text[pos:])
            elif not text.startswith(child.label, pos):
                prefix_len = common_prefix_length(
                    child.label, text[pos : pos + len(child.label)]
                )
                split_node = _Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label, child = child.label[prefix_len:], split_node
            node.children[text[pos]] = child
            node, pos = child, pos + len(child.label)
        node.rows.append(row_index)
        if doc_id is not None and (node.least_id is None or doc_id < node.least_id):
            node.least_id = doc_id

    def terminals(self) -> Iterator[tuple[bytes, int | None, list[int]]]:
        """Yield each distinct text with its minimum id and row indices."""
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            stack.extend((text, child) for child in node.children.values())
            if node.rows:
                yield text, node.least_id, node.rows
