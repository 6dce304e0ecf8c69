"""Random-hyperplane locality-sensitive hashing (LSH) and multi-probe bucket selection.

Similar vectors differ in few bits, mostly those whose hyperplane is close to the query (Lv et al., "Multi-probe LSH",
2007). Hyperplanes are seeded and data-independent, so codes never go stale. A bucket is a hash code prefix whose
length can be chosen per search (Bawa et al., "LSH forest", 2005).
"""

from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np

CODE_BITS = 32
# Limits on how many of a query's lowest-margin bits can be flipped, and on the number of probes per table.
FLIPPED_BITS = 8
MAX_PROBES = 32

_DEVIATIONS = np.linspace(0, 8, 1025)
_NORMAL_TAIL = np.array([NormalDist().cdf(-deviation) for deviation in _DEVIATIONS])


@dataclass(frozen=True)
class SignHashes:
    """`tables` independent hash functions for vectors of dimension `length`. A code's high bits are its table index."""

    length: int
    tables: int = 8
    seed: int = 42

    def __post_init__(self):
        if min(self.length, self.tables) < 1:
            raise ValueError(
                "An index needs a positive vector length and at least one table."
            )

    @cached_property
    def _planes(self) -> np.ndarray:
        """Generate the hyperplanes. Stored codes rely on NumPy's guarantee that the `RandomState` stream is stable."""
        return np.random.RandomState(self.seed).standard_normal(
            (self.length, self.tables * CODE_BITS)
        )

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signed distances of normalized vectors from the hyperplanes, indexed by vector, table and bit."""
        vectors = vectors / np.linalg.norm(
            vectors.astype(np.float64), axis=1, keepdims=True
        )
        return (vectors @ self._planes).reshape(len(vectors), self.tables, CODE_BITS)

    def codes(self, margins: np.ndarray) -> np.ndarray:
        return (margins > 0) @ (1 << np.arange(CODE_BITS))[::-1] | np.arange(
            self.tables
        ) << CODE_BITS


class ProbeSequence:
    """The `depth`-bit `buckets` to probe per query and table: the query's own first, then by decreasing likelihood."""

    def __init__(self, hashes: SignHashes, vectors: np.ndarray, depth: int):
        margins = hashes.margins(vectors)
        bits_by_margin = np.argsort(np.abs(margins[..., :depth]), stable=True)
        self._margins = np.take_along_axis(np.abs(margins), bits_by_margin, axis=-1)
        num_flip_bits = min(depth, FLIPPED_BITS)
        self._flips = (
            np.arange(2**num_flip_bits) >> np.arange(num_flip_bits)[:, None] & 1
        )
        self._order = np.argsort(
            self._margins[..., :num_flip_bits] @ self._flips, stable=True
        )[..., :MAX_PROBES]
        masks = self._summed(2.0 ** (depth - 1 - bits_by_margin)).astype(np.int64)
        self.buckets = hashes.codes(margins)[..., None] >> CODE_BITS - depth ^ masks

    def miss_chances(self, cosines: np.ndarray) -> np.ndarray:
        """Return, per query and n, the probability that n + 1 probes per table miss a vector at the given cosine.

        Given the query's margin, the other vector's margin is normally distributed, so each bit differs with a known
        probability. More similar vectors are missed less often. For a non-positive cosine, a miss is assumed unless
        the probes cover a full table.
        """
        cotangents = np.maximum(cosines, 0) / np.sqrt(np.maximum(1 - cosines**2, 1e-12))
        flip_probs = np.interp(
            self._margins * cotangents[:, None, None], _DEVIATIONS, _NORMAL_TAIL
        )
        log_collision_probs = np.log1p(-flip_probs).sum(axis=-1, keepdims=True)
        hit_probs = np.exp(
            log_collision_probs + self._summed(np.log(flip_probs / (1 - flip_probs)))
        ).cumsum(axis=-1)
        miss_probs = np.where(
            cosines[:, None] > 0, np.maximum(1 - hit_probs, 0).prod(axis=1), 1
        )
        miss_probs[:, 2 ** self._margins.shape[-1] - 1 :] = 0
        return miss_probs

    def _summed(self, bit_weights: np.ndarray) -> np.ndarray:
        """Sum `bit_weights` over the bits flipped by each probe."""
        return np.take_along_axis(
            bit_weights[..., : len(self._flips)] @ self._flips, self._order, axis=-1
        )
