"""Look up encoders by the model names used in job configs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.encoders.base import Encoder
from framevec.encoders.linear import LINEAR_KINDS
from framevec.encoders.pretrained import ClipEncoder, NavitEncoder, OnnxGridEncoder
from framevec.errors import ConfigError

# Built-in models that job configs can use without registering them.
PRETRAINED_MODELS = {
    "CLIP": ClipEncoder,
    "VL3-SigLIP-NaViT": NavitEncoder,
    "onnx": OnnxGridEncoder,
}

# Job configs set these for every model; a factory receives them only if it declares them.
_COMMON_OPTIONS = {"path", "devices"}


class EncoderCatalog:
    """Registry of pretrained models, custom encoders and a table of linear checkpoints."""

    def __init__(self, checkpoints: DataFrame | None = None):
        self._checkpoints = checkpoints
        self._entries: dict[str, Encoder | Callable[..., Encoder]] = dict(
            PRETRAINED_MODELS
        )

    def register(self, name: str, entry: Encoder | Callable[..., Encoder]) -> None:
        """Register an encoder instance, or a factory that takes a job config's model options."""
        self._entries[name] = entry

    def get(self, name: str, **options) -> Encoder:
        """Return the named encoder. Large weights are loaded lazily, when a task uses it."""
        if name not in self._entries:
            self._entries[name] = self._linear_encoder(name)
        entry = self._entries[name]
        if isinstance(entry, Encoder):
            return entry
        unsupported = _COMMON_OPTIONS - inspect.signature(entry).parameters.keys()
        try:
            return entry(
                **{
                    key: value
                    for key, value in options.items()
                    if key not in unsupported
                }
            )
        except TypeError as error:
            raise ConfigError(f"wrong options for model {name!r}: {error}") from error

    def ready(self) -> dict[str, Encoder]:
        """Return the encoders that are already instantiated and need no options."""
        return {
            name: entry
            for name, entry in self._entries.items()
            if isinstance(entry, Encoder)
        }

    def _linear_encoder(self, name: str) -> Encoder:
        checkpoint = None
        if self._checkpoints is not None:
            checkpoint = self._checkpoints.where(F.col("model_name") == name).first()
        if checkpoint is None:
            raise ConfigError(f"unknown model {name!r}")
        if checkpoint.model_kind not in LINEAR_KINDS:
            raise ConfigError(
                f"model {name!r} is of unknown kind {checkpoint.model_kind!r}"
            )
        return LINEAR_KINDS[checkpoint.model_kind](checkpoint.weights, checkpoint.bias)
