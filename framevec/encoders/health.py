"""Health checks that prevent encoder or device failures from being recorded as bad videos."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from framevec.encoders.base import EncoderOutput
from framevec.encoders.isolation import IsolatedEncoder, LocalEncoder, format_error
from framevec.errors import SetupError

# This many consecutive failures trigger a health check without waiting for the task to end.
FAILURE_THRESHOLD = 8

_BROKEN_ENCODER_MESSAGE = "the encoder fails whatever the picture"
# Matches out-of-memory errors from Python, PyTorch and ONNX Runtime.
_OOM_PATTERN = re.compile("MemoryError|out of memory|failed to allocate", re.IGNORECASE)


def should_retry_with_isolation(error: Exception) -> bool:
    """Return whether Spark aborted a job because of a Python worker crash or a broken encoder."""
    return any(
        marker in str(error)
        for marker in ("Python worker exited unexpectedly", _BROKEN_ENCODER_MESSAGE)
    )


def is_out_of_memory(reason: str) -> bool:
    return bool(_OOM_PATTERN.search(reason))


def _is_finite_output(output: EncoderOutput) -> bool:
    return all(np.isfinite(vectors).all() for vectors in output.features.values())


class CircuitBreaker:
    """Fails the task if its encoder fails on input frames and then also fails a health check.

    The check uses the last successfully encoded image and the encoder's test images. Spark then
    retries the task, possibly on another device, and fails the job if the retries fail too.
    Nothing is committed.
    """

    def __init__(self, runner: LocalEncoder | IsolatedEncoder, features: Sequence[str]):
        self._running, self._features = runner, features
        self._served: list[np.ndarray] = []
        self._n_in_a_row, self._is_suspect = 0, False

    def note_result(self, image: np.ndarray, output: EncoderOutput) -> None:
        if not _is_finite_output(output):
            self.note_failure()
        elif output.features:
            self._served, self._n_in_a_row = [image], 0

    def note_failure(self) -> None:
        self._n_in_a_row, self._is_suspect = self._n_in_a_row + 1, True
        if self._n_in_a_row == FAILURE_THRESHOLD:
            self.check()

    def check(self) -> None:
        """Raise if any frame has failed since the last check and the encoder is unhealthy."""
        if self._is_suspect and (reason := self._complaint()):
            raise SetupError(f"{_BROKEN_ENCODER_MESSAGE}: {reason}")
        self._is_suspect = False

    def end_if_spoilt(self) -> bool:
        """Terminate an isolated encoder if it is unhealthy, and return whether it was terminated.

        Some accelerator errors persist until the process exits, so they are treated as crashes.
        """
        is_unhealthy = (
            isinstance(self._running, IsolatedEncoder) and self._complaint() is not None
        )
        if is_unhealthy:
            self._running.close()
        return is_unhealthy

    def _complaint(self) -> str | None:
        reason = "it gives no finite vectors"
        for image in (*self._served, *self._running.call("test_cards")):
            try:
                output = self._running.call("encode", image[None], self._features)
            except Exception as error:
                reason = format_error(error)
                continue
            if output.features and _is_finite_output(output):
                return None
        return reason
