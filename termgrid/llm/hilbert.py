"""Hilbert curve sort keys for documents. Documents with similar tokens get similar keys."""

import numpy as np

from termgrid.llm.text_arrays import parent_indices

FEATURE_BITS = 7
FEATURES = 1 << FEATURE_BITS
KEY_BITS = 63
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_features(token_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Feature-hash each non-empty token sequence. Values are square roots of relative frequencies, scaled to uint8."""
    flat_indices = (
        parent_indices(token_counts) << FEATURE_BITS
        | token_ids * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
    )
    frequencies = (
        np.bincount(flat_indices, minlength=len(token_counts) * FEATURES).reshape(
            -1, FEATURES
        )
        / token_counts[:, None]
    )
    return np.rint(255 * np.sqrt(frequencies)).astype(np.uint8)


def compute_moments(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix of the features, bias column last. Results can be summed across partitions."""
    augmented = _with_bias_column(vectors)
    return augmented.T @ (augmented * weights[:, None])


def fit_pca_projection(summed_moments: np.ndarray, n_components: int) -> np.ndarray:
    """Fit an affine projection onto the top principal components, whitened to zero mean and unit variance."""
    moments = summed_moments / max(summed_moments[-1, -1], 1)
    mean = moments[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    components = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1)))[:, ::-1][
        :, :n_components
    ]
    return np.vstack([components, -mean @ components])


def compute_hilbert_keys(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project the vectors, spread them evenly over the unit cube with a sigmoid, and return their Hilbert indices."""
    bits = min(KEY_BITS // projection.shape[1], 16)
    points = (1 + np.tanh(0.85 * _with_bias_column(vectors) @ projection)) / 2
    return hilbert_index(np.minimum(points.T * 2**bits, 2**bits - 1), bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell in a grid with `2**bits` cells per side (Skilling, 2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(should_reflect, low_bits_mask, swap_mask)
    # The interleaved bits now form the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _with_bias_column(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.ones(len(vectors))])
