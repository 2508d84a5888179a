"""Lightweight encoders that linearly project each 2x2 cell. They need no accelerator."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from framevec.batches import BATCH_BYTES
from framevec.encoders.base import EncoderOutput, PackingEncoder, TokenEncoder
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED
from framevec.functions.pictures import (
    CELL_SIDE,
    centre_crop,
    split_into_cells,
    normalise,
)

CELL_INPUT_DIM = 3 * CELL_SIDE * CELL_SIDE
_CELL_CHUNK_SIZE = 256


class _Projection:
    def __init__(self, weights: Sequence[Sequence[float]], bias: Sequence[float]):
        self.dim = len(bias)
        if [len(row) for row in weights] != [self.dim] * CELL_INPUT_DIM:
            raise ConfigError(f"the weights must be {CELL_INPUT_DIM} by {self.dim}")
        self.weights = np.array(weights, dtype=np.float32)
        self.bias = np.array(bias, dtype=np.float32)

    def project(self, cells: np.ndarray) -> np.ndarray:
        """Project the last axis from a cell's pixel values to its embedding, clipped to [-1, 1]."""
        vectors = normalise(cells).reshape(-1, CELL_INPUT_DIM) @ self.weights
        vectors += self.bias
        return vectors.clip(-1, 1, out=vectors).reshape(*cells.shape[:-1], self.dim)


class LinearGridEncoder(_Projection, PackingEncoder):
    """Produces one embedding per cell at the image's native resolution."""

    def stack_size(self, height: int, width: int) -> int:
        return BATCH_BYTES // (height * width * self.dim)

    def patches(self, images: np.ndarray) -> np.ndarray:
        return self.project(split_into_cells(images))

    def grid_size(self, height: int, width: int) -> tuple[int, int]:
        return height // CELL_SIDE, width // CELL_SIDE

    def packed_patches(
        self, images: Sequence[np.ndarray], grids: np.ndarray
    ) -> np.ndarray:
        cells = [
            split_into_cells(image[None]).reshape(-1, CELL_INPUT_DIM)
            for image in images
        ]
        return self.project(np.concatenate(cells))

    def encode(self, images: np.ndarray, features: Sequence[str]) -> EncoderOutput:
        rows, cols = self.grid_size(*images.shape[1:3])
        if PATCHES.name in features or not rows * cols:
            return super().encode(images, features)
        return EncoderOutput(rows, cols, {POOLED.name: self._pooled(images)[:, None]})

    def _pooled(self, images: np.ndarray) -> np.ndarray:
        """Mean-pool in chunks, since all embeddings of one full-size image would take gigabytes."""
        cells = split_into_cells(images).reshape(len(images), -1, CELL_INPUT_DIM)
        n_cells = cells.shape[1]
        totals = np.zeros((len(images), self.dim))
        images_per_chunk = max(1, _CELL_CHUNK_SIZE // n_cells)
        for image_start in range(0, len(images), images_per_chunk):
            chunk = slice(image_start, image_start + images_per_chunk)
            for start in range(0, n_cells, _CELL_CHUNK_SIZE):
                totals[chunk] += self.project(
                    cells[chunk, start : start + _CELL_CHUNK_SIZE]
                ).sum(1)
        return totals / n_cells


class LinearTokenEncoder(_Projection, TokenEncoder):
    """Encodes the four cells of the centre crop and prepends their maximum as the class token."""

    def stack_size(self, height: int, width: int) -> int:
        return min(4096, BATCH_BYTES // (height * width * 3))

    def tokens(self, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grid = self.project(split_into_cells(centre_crop(images)))
        cells = grid.reshape(len(images), -1, self.dim)
        class_token = cells.max(axis=1)
        return np.concatenate([class_token[:, None], cells], axis=1), class_token / 2


LINEAR_KINDS = {"grid": LinearGridEncoder, "token": LinearTokenEncoder}
