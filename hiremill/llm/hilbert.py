"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np

from hiremill.execution import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must range from 0 to ``2 ** bits - 1``.

    Cells with consecutive keys are adjacent. The number of dimensions times ``bits`` must not exceed 63.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
