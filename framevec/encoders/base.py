"""Encoder base classes. Subclass :class:`GridEncoder` or :class:`TokenEncoder`."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple, Self

import numpy as np
from pyspark import TaskContext

from framevec.batches import BATCH_BYTES
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED, POOLER, TOKENS, get_feature

TEST_IMAGE_SIZES = (224, 32, 4)
MAX_TIMEOUT_SECONDS = 86_400


class EncoderOutput(NamedTuple):
    """A batch's grid size and an ``[n, vectors, dim]`` array per feature (none for empty grids)."""

    grid_rows: int
    grid_cols: int
    features: dict[str, np.ndarray]

    @classmethod
    def of_grid(cls, grid: np.ndarray, features: Sequence[str]) -> EncoderOutput:
        """Build the requested features from ``[n, rows, cols, dim]`` cell embeddings."""
        batch_size, rows, cols, dim = grid.shape
        vectors = grid.reshape(batch_size, rows * cols, dim)
        outputs = dict.fromkeys(features if grid.size else (), vectors)
        if POOLED.name in outputs:
            outputs[POOLED.name] = vectors.mean(axis=1, dtype=np.float64, keepdims=True)
        return cls(rows, cols, outputs)


class Encoder(ABC):
    """Encodes ``[n, height, width, 3]`` batches of same-size images into embeddings.

    Instances are serialized to every task, so they should hold only configuration and load large
    weights in :meth:`load`. ``dim`` is the embedding dimension, if known before loading. A call
    that exceeds ``timeout_seconds`` is killed and treated as a crash. Loading has no timeout.
    """

    features: tuple[str, ...] = ()
    dim: int | None = None
    timeout_seconds: float | None = None

    def with_timeout(self, seconds: float | None) -> Self:
        """Return a copy with a per-call timeout, or this encoder as is if ``seconds`` is None."""
        if seconds is None:
            return self
        if type(seconds) not in (int, float) or not 0 < seconds <= MAX_TIMEOUT_SECONDS:
            raise ConfigError(
                f"a timeout is above 0 and at most a day in seconds, not {seconds!r}"
            )
        encoder = copy.copy(self)
        encoder.timeout_seconds = seconds
        return encoder

    def load(self) -> str:
        """Initialize at the start of a task and return the device name. An error fails the job."""
        return "cpu"

    def stack_size(self, height: int, width: int) -> int:
        """Return the batch size for images of this size."""
        return min(256, BATCH_BYTES // (height * width * 3))

    @abstractmethod
    def encode(self, images: np.ndarray, features: Sequence[str]) -> EncoderOutput:
        """Compute the requested features in a single forward pass."""

    def test_cards(self) -> list[np.ndarray]:
        """Return health check images, at least one of which a working encoder must accept.

        They distinguish a broken encoder from bad videos. Override this if the encoder supports
        none of the default sizes.
        """
        pixel_values = np.arange(64, 191, dtype=np.uint8)
        return [np.resize(pixel_values, (size, size, 3)) for size in TEST_IMAGE_SIZES]

    def check_features(self, features: Sequence[str]) -> None:
        """Raise ``ConfigError`` if ``features`` is empty or has duplicate or unsupported names."""
        if not features or len(set(features)) != len(features):
            raise ConfigError(
                f"list at least one feature, and none twice: {list(features)}"
            )
        for name in features:
            if get_feature(name).name not in self.features:
                raise ConfigError(
                    f"the encoder offers {list(self.features)}, not {name!r}"
                )


class GridEncoder(Encoder):
    """Produces one embedding per grid cell, plus their mean. The grid scales with the image."""

    features = (PATCHES.name, POOLED.name)

    @abstractmethod
    def patches(self, images: np.ndarray) -> np.ndarray:
        """Return the ``[n, rows, cols, dim]`` cell embeddings."""

    def encode(self, images: np.ndarray, features: Sequence[str]) -> EncoderOutput:
        return EncoderOutput.of_grid(self.patches(images), features)


class PackingEncoder(GridEncoder):
    """A grid encoder that can also pack mixed-size images into one unpadded sequence of cells."""

    @abstractmethod
    def grid_size(self, height: int, width: int) -> tuple[int, int]:
        """Return the number of grid rows and columns for an image of this size."""

    @abstractmethod
    def packed_patches(
        self, images: Sequence[np.ndarray], grids: np.ndarray
    ) -> np.ndarray:
        """Return the images' concatenated ``[cells, dim]`` embeddings, given ``[n, 2]`` grids."""


class TokenEncoder(Encoder):
    """Produces a fixed number of tokens per image, plus the model's pooler output."""

    features = (TOKENS.name, POOLER.name)

    @abstractmethod
    def tokens(self, images: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``[n, tokens, dim]`` hidden states and the ``[n, dim]`` pooler output."""

    def encode(self, images: np.ndarray, features: Sequence[str]) -> EncoderOutput:
        hidden, pooler = self.tokens(images)
        outputs = {TOKENS.name: hidden, POOLER.name: pooler[:, None]}
        return EncoderOutput(
            1, hidden.shape[1], {name: outputs[name] for name in features}
        )


@cache
def _get_worker_id() -> int:
    """Return the worker's first task attempt id. Tasks that start together have consecutive ids."""
    context = TaskContext.get()
    return context.taskAttemptId() if context else 0


def get_task_device(devices: Sequence[str] = ()) -> str:
    """Return the task's Spark-assigned GPU, falling back to one of ``devices``, then to the CPU.

    A Python worker always picks the same entry of ``devices``, so it holds one copy of the model.
    """
    context = TaskContext.get()
    gpu = context.resources().get("gpu") if context else None
    if gpu:
        return f"cuda:{gpu.addresses[0]}"
    return devices[_get_worker_id() % len(devices)] if devices else "cpu"
