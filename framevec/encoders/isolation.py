"""Run an encoder in a subprocess, so a crash or hang fails one image instead of the whole task."""

from __future__ import annotations

import faulthandler
import os
import subprocess
import sys
from contextlib import suppress
from multiprocessing import Pipe
from multiprocessing.connection import Connection
from typing import Any

from pyspark import TaskContext, cloudpickle

from framevec.encoders.base import Encoder
from framevec.errors import EncoderCrashError, EncoderError, SetupError

_SUBPROCESS_SCRIPT = (
    f"import sys, {__name__} as it; it.answer_calls(*map(int, sys.argv[1:]))"
)


def format_error(error: Exception) -> str:
    """Format an encoder error as a failure reason, identically for local and isolated encoders."""
    return (
        str(error)
        if isinstance(error, EncoderError)
        else f"{type(error).__name__}: {error}"
    )


class LocalEncoder:
    """Calls an encoder in the task's own process. This is the default and the faster option.

    Native code cannot be interrupted, so a call that times out kills the worker and writes a
    stack trace to the executor log. The task is then retried with the encoder isolated.
    """

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self.device = encoder.load()

    def call(self, method: str, *args) -> Any:
        if (timeout := self._encoder.timeout_seconds) is None:
            return getattr(self._encoder, method)(*args)
        faulthandler.dump_traceback_later(timeout, file=sys.__stderr__, exit=True)
        try:
            return getattr(self._encoder, method)(*args)
        finally:
            faulthandler.cancel_dump_traceback_later()

    def close(self) -> None:
        """Do nothing; the worker keeps the model cached for its next task."""


class IsolatedEncoder:
    """Calls an encoder in a subprocess over two pipes. After a crash, the next call restarts it.

    The subprocess is a new interpreter rather than a fork because accelerators are not fork-safe.
    """

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self.device = self._start()

    def call(self, method: str, *args) -> Any:
        if self._child.returncode is not None:
            self._start()
        return self._ask((method, args), self._encoder.timeout_seconds)

    def close(self) -> None:
        self._requests.close()
        self._answers.close()
        self._child.kill()
        self._child.wait()

    def _start(self) -> str:
        (child_reader, self._requests), (self._answers, child_writer) = Pipe(
            False
        ), Pipe(False)
        with child_reader, child_writer:
            child_fds = child_reader.fileno(), child_writer.fileno()
            self._child = subprocess.Popen(
                [sys.executable, "-c", _SUBPROCESS_SCRIPT, *map(str, child_fds)],
                env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)},
                stdin=subprocess.DEVNULL,
                pass_fds=child_fds,
            )
        try:
            return self._ask((TaskContext.get(), self._encoder))
        except EncoderError as error:
            self.close()
            raise SetupError(f"the encoder cannot load: {error}") from error

    def _ask(self, request: tuple, timeout: float | None = None) -> Any:
        try:
            self._requests.send_bytes(cloudpickle.dumps(request))
            if not self._answers.poll(timeout):
                self.close()
                raise EncoderCrashError(
                    f"the encoder gave no answer within {timeout:g} seconds"
                )
            result, error_message = self._answers.recv()
        except (EOFError, OSError) as error:
            self.close()
            status = self._child.returncode
            raise EncoderCrashError(
                f"the encoder's process ended with status {status}"
            ) from error
        if error_message:
            raise EncoderError(error_message)
        return result


def answer_calls(read_fd: int, write_fd: int) -> None:
    """Subprocess entry point: load the encoder and serve requests until the pipe is closed."""
    requests = Connection(read_fd, writable=False)
    responses = Connection(write_fd, readable=False)
    # Unpickling the TaskContext also installs it in this process, with the device Spark assigned.
    _, encoder = requests.recv()
    method, args = "load", ()
    with suppress(EOFError):
        while True:
            try:
                response = getattr(encoder, method)(*args), None
            except Exception as error:
                response = None, format_error(error)
            responses.send(response)
            method, args = requests.recv()
