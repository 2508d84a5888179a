"""NumPy routines for batches of RGB images, shaped ``[n, height, width, 3]``."""

from __future__ import annotations

import numpy as np

CELL_SIDE = 2
SQUARE_SIDE = 4


def resize(images: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize with nearest-neighbour interpolation, without cropping."""
    _, old_height, old_width, _ = images.shape
    if (height, width) == (old_height, old_width):
        return images
    rows = np.arange(height) * old_height // height
    columns = np.arange(width) * old_width // width
    return images.take(rows, axis=1).take(columns, axis=2)


def centre_crop(images: np.ndarray, side: int = SQUARE_SIDE) -> np.ndarray:
    """Crop to the largest centred square and resize it to ``side`` pixels."""
    _, height, width, _ = images.shape
    crop_size = min(height, width)
    top = (height - crop_size) // 2
    left = (width - crop_size) // 2
    return resize(images[:, top : top + crop_size, left : left + crop_size], side, side)


def channels_first(images: np.ndarray) -> np.ndarray:
    """Transpose to ``[n, 3, height, width]``."""
    return images.transpose(0, 3, 1, 2)


def normalise(pixels: np.ndarray) -> np.ndarray:
    """Map bytes to 32-bit floats in [-1, 1)."""
    return (pixels.astype(np.float32) - 128) / 128


def split_into_cells(images: np.ndarray, side: int = CELL_SIDE) -> np.ndarray:
    """Split into square, channels-first patches, shaped ``[n, rows, cols, 3 * side * side]``.

    Leftover pixels at the right and bottom edges are dropped.
    """
    n_images, height, width, _ = images.shape
    rows, cols = height // side, width // side
    patches = images[:, : rows * side, : cols * side].reshape(
        n_images, rows, side, cols, side, 3
    )
    return patches.transpose(0, 1, 3, 5, 2, 4).reshape(
        n_images, rows, cols, 3 * side * side
    )
