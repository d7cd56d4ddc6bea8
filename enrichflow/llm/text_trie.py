"""A compressed trie of whole texts, which finds equal ones and the smallest id of each."""

from __future__ import annotations


class Node:
    """A stretch of bytes that all texts below share; ``least`` is the smallest id of the text that ends here."""

    __slots__ = ("label", "edges", "least", "failed")

    def __init__(self, label: bytes):
        self.label = label
        self.edges: dict[int, Node] = {}
        self.least: int | None = None
        self.failed: int | None = None


class TextTrie:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, text_id: int) -> Node:
        """Add a text; the node returned stays its terminal, so ``least`` is final once all are in."""
        node, at = self.root, 0
        while at < len(text):
            below = node.edges.get(text[at])
            if below is None:
                below = Node(text[at:])
                node.edges[text[at]] = below
            elif not text.startswith(below.label, at):
                shared = _shared_length(below.label, text, at)
                upper = Node(below.label[:shared])
                upper.edges[below.label[shared]] = below
                below.label = below.label[shared:]
                node.edges[text[at]] = below = upper
            node, at = below, at + len(below.label)
        node.least = text_id if node.least is None else min(node.least, text_id)
        return node


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """Leading bytes that a label shares with ``text`` from ``at`` on; at least one, not all."""
    same, differs = 1, len(label)
    while differs - same > 1:
        half = (same + differs) // 2
        if label[same:half] == text[at + same:at + half]:
            same = half
        else:
            differs = half
    return same
