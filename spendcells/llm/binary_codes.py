"""Binary vector quantization (one bit per dimension) with correction factors for inner product estimation.

A vector's residual from its cell centroid is randomly rotated, and the sign bits form its code. Dividing by
the alignment between the code and the residual makes the inner product estimate unbiased and gives
its standard error. See Gao and Long, "RaBitQ", 2024.
"""

from typing import NamedTuple

import numpy as np

# Codes are padded to a multiple of this many bits.
WORD_BITS = 64


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a matrix with orthonormal rows that maps a vector to a uniformly random direction in code space."""
    num_bits = -(-dimension // WORD_BITS) * WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )
    return (q * np.sign(r.diagonal())).T


class Codes(NamedTuple):
    """Packed sign bits (``signs``) and three correction factors for each vector.

    ``scale`` converts an inner product with the signs into an unbiased estimate, ``error`` bounds that
    estimate's standard error per unit of query residual norm, and ``shift`` is the inner product of
    the vector's residual and its centroid.
    """

    signs: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    shift: np.ndarray

    @classmethod
    def encode(
        cls, vectors: np.ndarray, centroids: np.ndarray, rotation: np.ndarray
    ) -> "Codes":
        """Quantize each row of ``vectors`` relative to the corresponding row of ``centroids``."""
        residuals = vectors - centroids
        rotated = residuals @ rotation
        num_bits = rotation.shape[1]
        squared_norm = np.square(rotated).sum(axis=1)
        scale = squared_norm / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(
            np.maximum(num_bits * np.square(scale) - squared_norm, 0) / (num_bits - 1)
        )
        return cls(
            np.packbits(rotated > 0, axis=1),
            scale,
            error,
            (residuals * centroids).sum(axis=1),
        )

    def upper_bounds(
        self,
        queries: np.ndarray,
        centroid: np.ndarray,
        rotation: np.ndarray,
        z_score: float,
    ) -> np.ndarray:
        """Return ``bounds[query, code]``, the estimated inner product plus ``z_score`` standard errors.

        All codes must be encoded relative to ``centroid``. The estimate, shifts and margin are linear
        terms, so they are computed in a single float32 matrix multiplication.
        """
        residuals = queries - centroid
        margins = z_score * np.linalg.norm(residuals, axis=1)
        signs = np.unpackbits(self.signs, axis=1) * 2.0 - 1
        query_terms = np.column_stack(
            [residuals @ rotation, margins, queries @ centroid, np.ones(len(queries))]
        )
        code_terms = np.column_stack(
            [signs * self.scale[:, None], self.error, np.ones(len(signs)), self.shift]
        )
        return query_terms.astype(np.float32) @ code_terms.astype(np.float32).T
