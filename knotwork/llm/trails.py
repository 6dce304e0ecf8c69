"""Persistent sequences with prefix sharing and logarithmic-time comparison."""

from collections.abc import Iterable

HASH_BASE = 1_000_003
HASH_MODULUS = 2**61 - 1


class Trail:
    """An immutable integer sequence, stored as a node that holds the last element and links to the preceding prefix.

    `ancestors[k]` is the prefix that is `2 ** k` elements shorter, and `digest` is a rolling hash of the sequence.
    """

    __slots__ = ("ancestors", "digest", "last", "length", "modulus")

    def __init__(self, modulus: int = HASH_MODULUS):
        self.ancestors = []
        self.digest = 0
        self.last = None
        self.length = 0
        self.modulus = modulus

    def extended(self, values: Iterable[int]) -> "Trail":
        node = self
        for value in values:
            parent, node = node, Trail(self.modulus)
            node.last, node.length, node.ancestors = value, parent.length + 1, [parent]
            node.digest = (parent.digest * HASH_BASE + value + 1) % self.modulus
            for level in range(node.length.bit_length() - 1):
                node.ancestors.append(node.ancestors[level].ancestors[level])
        return node

    def letters(self) -> list[int]:
        values, node = [], self
        while node.length:
            values.append(node.last)
            node = node.ancestors[0]
        return values[::-1]

    def prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def common_length(self, other: "Trail") -> int:
        """Return the length of the longest common prefix.

        Binary lifting moves both nodes back while their hashes differ, which guarantees a mismatch. Equal hashes may
        be a collision, so the remaining prefixes are compared element by element back to their first shared node.
        """
        node = self.prefix(other.length)
        other = other.prefix(self.length)
        if node.digest != other.digest:
            for level in reversed(range(len(node.ancestors))):
                if (
                    level < len(node.ancestors)
                    and node.ancestors[level].digest != other.ancestors[level].digest
                ):
                    node = node.ancestors[level]
                    other = other.ancestors[level]
            node = node.ancestors[0]
            other = other.ancestors[0]
        prefix_length = node.length
        while node is not other and node.length:
            prefix_length = (
                prefix_length if node.last == other.last else node.length - 1
            )
            node = node.ancestors[0]
            other = other.ancestors[0]
        return prefix_length

    def __lt__(self, other: "Trail") -> bool:
        prefix_length = self.common_length(other)
        if prefix_length in (self.length, other.length):
            return self.length < other.length
        return (
            self.prefix(prefix_length + 1).last < other.prefix(prefix_length + 1).last
        )
