"""Find similar unit vectors by counting collisions across random projections.

For two unit vectors at distance d, the difference of their Gaussian projections is normally distributed
with standard deviation d. A window centered on the query therefore contains a nearby vector in most
projections and a distant one in few. The binomial distribution gives the minimum collision count for a
target recall.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

import numpy as np

# Per-projection collision probability for a pair at the threshold. Determines the window width.
_COLLISION_RATE = 0.9


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds pairs at cosine similarity ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs. The false negative budget is split evenly between cell
    partitioning and collision counting over ``n_lines`` projections.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    n_lines: int = 48
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1 and 0 < self.recall < 1 and 0 < self.n_lines < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and n_lines between 0 and 256"
            )

    @property
    def half_window(self) -> float:
        """The half-width of the collision window centered on a query's projection."""
        return NormalDist(sigma=math.sqrt(2 - 2 * self.threshold)).inv_cdf(
            (1 + _COLLISION_RATE) / 2
        )

    @property
    def least_collisions(self) -> int:
        """The minimum collision count for a candidate pair, set as high as the recall target allows."""
        n, rate = self.n_lines, _COLLISION_RATE
        cdf = accumulate(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def cells(self, unit_vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Return each vector's cell id in several LSH tables, each defined by ``n_planes`` random hyperplanes.

        Uses the fewest tables for which a pair at the threshold shares at least one cell with the required probability.
        """
        miss_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_planes
        n_tables = (
            math.ceil(math.log((1 - self.recall) / 2, miss_probability))
            if n_planes
            else 1
        )
        planes = np.random.default_rng([self.seed, 0]).standard_normal(
            (n_tables, unit_vectors.shape[1], n_planes)
        )
        return np.column_stack(
            [
                (unit_vectors @ normals > 0) @ (1 << np.arange(n_planes))
                for normals in planes
            ]
        )

    def collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """For each query and point, count the projections in which the point falls within the query's window."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.n_lines, queries.shape[1])
        )
        counts = np.zeros((len(queries), len(points)), np.uint8)
        rank_dtype = np.min_scalar_type(len(points))
        half_width = self.half_window
        for centers, values in zip(directions @ queries.T, directions @ points.T):
            sorted_values = np.sort(values)
            ranks = sorted_values.searchsorted(values).astype(rank_dtype)
            start = sorted_values.searchsorted(centers - half_width).astype(rank_dtype)[
                :, None
            ]
            end = sorted_values.searchsorted(centers + half_width, "right").astype(
                rank_dtype
            )[:, None]
            # Ranks are unsigned, so those below the window start wrap around and fail the range check.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
