"""Exceptions that callers are expected to handle."""


class ConfigError(ValueError):
    """The job configuration has an unknown, undeclared or conflicting setting."""


class SchemaMismatchError(ConfigError):
    """An existing table does not match its declared schema."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same database first; no part of this commit is visible."""


class SetupError(RuntimeError):
    """The decoder or encoder is failing for reasons unrelated to the input videos."""


class EncoderError(RuntimeError):
    """An encoder running in a subprocess failed on a batch of images."""


class EncoderCrashError(EncoderError):
    """The encoder subprocess crashed or timed out on a batch of images."""


class BadVideoError(Exception):
    """A video cannot be processed. Jobs record the failure and continue with the other videos.

    ``stage`` is ``read``, ``probe`` or ``decode``.
    """

    def __init__(self, stage: str, reason: str):
        super().__init__(stage, reason)
        self.stage = stage
        self.reason = reason
