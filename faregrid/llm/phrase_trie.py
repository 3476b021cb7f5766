"""Phrase counts in bounded memory: a shallow trie of word ids over hash containers."""

from __future__ import annotations

from collections.abc import Iterator

#: Phrases that a container holds before it bursts into one per next word.
BURST = 4_096


class PhraseTrie:
    """Counts of phrases, which are tuples of word ids.

    The first word leads to a container, a hash table keyed by the remaining
    words.  One that grows beyond ``burst`` phrases becomes a node: its phrases
    move into a container for each next word.  So whole subtrees, which are
    all phrases with a common prefix, can be taken out at once.
    """

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.root: dict[int, tuple[dict, dict]] = {}
        #: Phrases under each first word.
        self.sizes: dict[int, int] = {}

    def add(self, phrase: tuple[int, ...], n: int) -> None:
        """Count ``phrase`` ``n`` more times."""
        first, children, at = phrase[0], self.root, 1
        # A node is a pair: its container, and its children once it has burst.
        while True:
            node = children.get(phrase[at - 1])
            if node is None:
                node = children[phrase[at - 1]] = ({}, {})
            if not node[1] or at == len(phrase):
                break
            children, at = node[1], at + 1
        container, rest = node[0], phrase[at:]
        if rest in container:
            container[rest] += n
            return
        container[rest] = n
        self.sizes[first] = self.sizes.get(first, 0) + 1
        if len(container) > self.burst and not node[1]:
            self._burst(node)

    @staticmethod
    def _burst(node: tuple[dict, dict]) -> None:
        container, children = node
        for rest in [r for r in container if r]:
            children.setdefault(rest[0], ({}, {}))[0][rest[1:]] = container.pop(rest)

    def __len__(self) -> int:
        return sum(self.sizes.values())

    def spill(self, keep: int) -> Iterator[tuple[int, dict[tuple[int, ...], int]]]:
        """Take out the largest subtrees until ``keep`` phrases are left: first word, and counts of its phrases."""
        size = len(self)
        for first in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if size <= keep:
                return
            size -= self.sizes.pop(first)
            yield first, dict(self._phrases((first,), self.root.pop(first)))

    def _phrases(self, prefix: tuple[int, ...], node: tuple[dict, dict]) -> Iterator[tuple[tuple[int, ...], int]]:
        for rest, n in node[0].items():
            yield prefix + rest, n
        for word, child in node[1].items():
            yield from self._phrases((*prefix, word), child)
