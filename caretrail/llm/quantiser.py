"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jegou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search"
(2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODES_PER_SUBSPACE = 64
KMEANS_ITERATIONS = 10
# Batch size for distance computations.
POINTS_PER_STEP = 1024
# Allows for float32 rounding error in a difference of squared distances.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse ``centroids``, one per inverted list, and one codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> ProductQuantiser:
        """Train on a sample. The sample affects pruning efficiency, not search results."""
        rng = np.random.default_rng(0)
        sample = _pad_or_truncate(
            sample, -(-sample.shape[1] // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
        )
        centroids = _k_means(sample, n_lists, rng)
        residuals = _split_subspaces(
            sample - centroids[_nearest_centroid(sample, centroids)]
        )
        codebooks = np.array(
            [_k_means(subvectors, CODES_PER_SUBSPACE, rng) for subvectors in residuals]
        )
        return cls(centroids, codebooks)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1])
        list_ids = _nearest_centroid(vectors, self.centroids)
        residuals = _split_subspaces(vectors - self.centroids[list_ids])
        codes = np.array(
            [_nearest_centroid(*pair) for pair in zip(residuals, self.codebooks)]
        )
        reconstructed = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return (
            list_ids,
            codes.T.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=(0, 2)),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a boolean mask of the inverted lists that each vector must probe.

        For any two vectors within ``radius``, at least one probes the other's list. Vectors in
        different lists lie on opposite sides of the hyperplane midway between the centroids, so
        their distances to it sum to at most their distance to each other. It is therefore enough
        to probe every list whose hyperplane is within half the radius.
        """
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1]).astype(np.float64)
        centroids = self.centroids.astype(np.float64)
        masks = []
        for start in range(0, len(vectors), POINTS_PER_STEP):
            batch = slice(start, start + POINTS_PER_STEP)
            sq_distances = _squared_distances(vectors[batch], centroids)
            centroid_distances = np.sqrt(
                np.maximum(_squared_distances(centroids[list_ids[batch]], centroids), 0)
            )
            # Equals the distance to the hyperplane times twice the distance between the centroids.
            scaled_margins = sq_distances - np.take_along_axis(
                sq_distances, list_ids[batch, None], axis=1
            )
            masks.append(
                scaled_margins <= radius * centroid_distances + _ROUNDING_TOLERANCE
            )
        return np.concatenate(masks)

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from queries to a list's encoded vectors by table lookup."""
        residuals = (
            _pad_or_truncate(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            sq_distances += _squared_distances(codebook, subvectors)[subspace_codes]
        return np.sqrt(np.maximum(sq_distances.T, 0))


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate to ``dim``. Neither increases distances, so no neighbour is missed."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.array(np.hsplit(vectors, vectors.shape[1] // SUBSPACE_WIDTH))


def _squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        + (other_points**2).sum(axis=1)
        - points @ (2 * other_points.T)
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    assignments = []
    for start in range(0, len(points), POINTS_PER_STEP):
        sq_distances = _squared_distances(
            points[start : start + POINTS_PER_STEP], centroids
        )
        assignments.append(sq_distances.argmin(axis=1).astype(np.int32))
    return np.concatenate(assignments)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), n_clusters, replace=n_clusters > len(points))
    ]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroid(points, centroids)
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = np.array(
            [
                np.bincount(assignments, coordinate, n_clusters)
                for coordinate in points.T
            ]
        ).T
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
