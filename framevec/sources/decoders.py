"""Adapters that read one video file inside a task.

A decoder only reports a header, lists frame times and fetches pictures by number. Which frames to
take is decided outside it, so every decoder samples alike, and one video can be shared among tasks.
"""

from __future__ import annotations

import re
import shutil
import subprocess
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from framevec.batches import BATCH_BYTES
from framevec.errors import BadVideoError, ConfigError, SetupError
from framevec.functions.pictures import resize
from framevec.sources.folder import open_file_system

# The uncompressed container starts with this mark and the header's length as a little-endian
# uint32. The JSON header follows, then frames: a little-endian double time and interleaved RGB.
RAW_MAGIC = b"RVID"
RAW_PREFIX_BYTES = 8
_TIMESTAMP_BYTES = 8
# How MP4 and MOV, AVI, and MKV files begin.
_COMPRESSED_MAGIC_PATTERN = re.compile(
    rb"(?s)....(ftyp|moov|mdat|free|wide)|RIFF....AVI |\x1a\x45\xdf\xa3"
)
_MAGIC_BYTES = 12


class ProbedVideo(NamedTuple):
    """A probed file. ``source`` is its location, or its content if it came from a table."""

    source: str | pa.Buffer
    height: int
    width: int


class Decoder(Protocol):
    """Methods raise :class:`BadVideoError` for a bad file. Any other error fails the job."""

    def header(self, location: str) -> bytes:
        """JSON with ``format`` and ``streams``, laid out as ``ffprobe`` prints them."""

    def frame_times(self, video: ProbedVideo) -> np.ndarray:
        """The rising times of all frames of the first video stream."""

    def pictures(
        self,
        video: ProbedVideo,
        frame_nos: np.ndarray,
        height: int,
        width: int,
        seek: float | None,
    ) -> np.ndarray:
        """The given frames, whose numbers never fall, as ``[n, height, width, 3]`` bytes.

        ``seek`` is a time between the first of them and the frame before it, if there is one.
        """


@contextmanager
def _open_source(source: str | pa.Buffer) -> Iterator[pa.NativeFile]:
    if not isinstance(source, str):
        yield pa.BufferReader(source)
        return
    system, path = open_file_system(source)
    try:
        with system.open_input_file(path) as file:
            yield file
    except OSError as error:
        raise BadVideoError("read", str(error)) from error


def _frame_size_bytes(video: ProbedVideo) -> int:
    return _TIMESTAMP_BYTES + video.height * video.width * 3


class RawDecoder:
    """Reads the uncompressed container, a bounded block at a time. Scales by nearest neighbour."""

    def header(self, location: str) -> bytes:
        with _open_source(location) as file:
            return file.read(self._body_start(file) - RAW_PREFIX_BYTES)

    def frame_times(self, video: ProbedVideo) -> np.ndarray:
        stride = _frame_size_bytes(video)
        with _open_source(video.source) as file:
            body = self._body_start(file)
            n_frames, leftover = divmod(file.size() - body, stride)
            if leftover:
                raise BadVideoError("decode", f"frame {n_frames} is cut off")
            times = np.empty(n_frames)
            per_block = max(1, BATCH_BYTES // stride)
            for first in range(0, n_frames, per_block):
                count = min(per_block, n_frames - first)
                file.seek(body + first * stride)
                block = file.read_buffer((count - 1) * stride + _TIMESTAMP_BYTES)
                times[first : first + count] = np.ndarray(
                    count, "<f8", block, strides=stride
                )
        if not (np.isfinite(times).all() and (times[1:] > times[:-1]).all()):
            raise BadVideoError(
                "decode", "frame times are not finite and strictly rising"
            )
        return times

    def pictures(
        self,
        video: ProbedVideo,
        frame_nos: np.ndarray,
        height: int,
        width: int,
        seek: float | None,
    ) -> np.ndarray:
        stride = _frame_size_bytes(video)
        is_compact = (frame_nos[-1] - frame_nos[0]) * stride <= BATCH_BYTES
        stacks = []
        with _open_source(video.source) as file:
            body = self._body_start(file)
            for group in [frame_nos] if is_compact else frame_nos[:, None]:
                first, last = int(group[0]), int(group[-1])
                file.seek(body + first * stride)
                block = np.frombuffer(
                    file.read_buffer((last - first + 1) * stride), np.uint8
                )
                if len(block) != (last - first + 1) * stride:
                    raise BadVideoError(
                        "decode", "the file shrank while it was being read"
                    )
                pixels = block.reshape(-1, stride)[group - first, _TIMESTAMP_BYTES:]
                stack = pixels.reshape(-1, video.height, video.width, 3)
                stacks.append(resize(stack, height, width))
        return np.concatenate(stacks)

    def excerpt(self, video: ProbedVideo, frame_nos: np.ndarray) -> bytes:
        """Content with only the given frames of other content, and with an empty header."""
        body = self._body_start(pa.BufferReader(video.source))
        frames = np.frombuffer(video.source, np.uint8, offset=body).reshape(
            -1, _frame_size_bytes(video)
        )
        return RAW_MAGIC.ljust(RAW_PREFIX_BYTES, b"\0") + frames[frame_nos].tobytes()

    @staticmethod
    def _body_start(file: pa.NativeFile) -> int:
        prefix = file.read(RAW_PREFIX_BYTES)
        start = RAW_PREFIX_BYTES + int.from_bytes(prefix[len(RAW_MAGIC) :], "little")
        if not prefix.startswith(RAW_MAGIC) or start > file.size():
            raise BadVideoError("probe", "no container mark or no whole header")
        return start


@dataclass(frozen=True)
class FfmpegDecoder:
    """Probes, decodes and scales compressed files with the FFmpeg programs, version 5.1 or later.

    Locations have to be mounted paths, or URLs that FFmpeg can open. With ``timeout_seconds``, a
    video on which one call takes longer counts as bad.
    """

    ffprobe: Sequence[str] = ("ffprobe",)
    ffmpeg: Sequence[str] = ("ffmpeg",)
    scaler: str = "bicubic"
    timeout_seconds: float | None = None

    def header(self, location: str) -> bytes:
        return self._run(
            "probe", self.ffprobe, "-show_format -show_streams -of json -i", location
        )

    def frame_times(self, video: ProbedVideo) -> np.ndarray:
        """Read the times off the packets, which needs no decoding."""
        options = "-select_streams v:0 -show_entries packet=pts_time,dts_time,flags -of csv=p=0 -i"
        lines = (
            self._run("decode", self.ffprobe, options, video.source).decode().split()
        )
        packets = (line.split(",") for line in lines if line.count(",") >= 2)
        shown = [
            dts if pts == "N/A" else pts
            for pts, dts, flags, *_ in packets
            if "D" not in flags
        ]
        if "N/A" in shown:
            raise BadVideoError("decode", "some frames have no time")
        return np.sort(np.array(shown, dtype=np.float64))

    def pictures(
        self,
        video: ProbedVideo,
        frame_nos: np.ndarray,
        height: int,
        width: int,
        seek: float | None,
    ) -> np.ndarray:
        frame_nos, repeats = np.unique(frame_nos, return_inverse=True)
        jump = "" if seek is None else f"-seek_timestamp 1 -ss {seek:.6f}"
        counted = frame_nos if seek is None else frame_nos - frame_nos[0]
        wanted = "+".join(f"eq(n,{number})" for number in counted)
        data = self._run(
            "decode",
            self.ffmpeg,
            f"-nostdin -noautorotate {jump} -i",
            video.source,
            f"-map 0:v:0 -vf select='{wanted}',scale={width}:{height}:flags={self.scaler} "
            f"-fps_mode passthrough -frames:v {len(frame_nos)} -f rawvideo -pix_fmt rgb24 pipe:1",
        )
        if len(data) != len(frame_nos) * height * width * 3:
            raise BadVideoError(
                "decode", f"frames from number {frame_nos[0]} on cannot be decoded"
            )
        return np.frombuffer(data, np.uint8).reshape(-1, height, width, 3)[repeats]

    def _run(
        self,
        stage: str,
        program: Sequence[str],
        before: str,
        location: str,
        after: str = "",
    ) -> bytes:
        command = [*program, "-v", "error", *before.split(), location, *after.split()]
        try:
            done = subprocess.run(
                command,
                stdin=subprocess.DEVNULL,
                capture_output=True,
                timeout=self.timeout_seconds,
            )
        except subprocess.TimeoutExpired as error:
            raise BadVideoError(
                stage, f"no answer within {error.timeout} seconds"
            ) from error
        if done.returncode:
            complaint = done.stderr.decode(errors="replace").strip()
            raise BadVideoError(stage, complaint or f"exit status {done.returncode}")
        return done.stdout


@dataclass(frozen=True)
class AutoDecoder:
    """Reads the uncompressed container itself and hands all other files to FFmpeg."""

    external: FfmpegDecoder = field(default_factory=FfmpegDecoder)

    def header(self, location: str) -> bytes:
        return self._decoder_for(location).header(location)

    def frame_times(self, video: ProbedVideo) -> np.ndarray:
        return self._decoder_for(video.source).frame_times(video)

    def pictures(
        self,
        video: ProbedVideo,
        frame_nos: np.ndarray,
        height: int,
        width: int,
        seek: float | None,
    ) -> np.ndarray:
        return self._decoder_for(video.source).pictures(
            video, frame_nos, height, width, seek
        )

    def _decoder_for(self, location: str) -> Decoder:
        with _open_source(location) as file:
            mark = file.read(_MAGIC_BYTES)
        if mark.startswith(RAW_MAGIC):
            return RawDecoder()
        if shutil.which(self.external.ffprobe[0]) and shutil.which(
            self.external.ffmpeg[0]
        ):
            return self.external
        if _COMPRESSED_MAGIC_PATTERN.match(mark):
            raise SetupError(
                f"{location} is a compressed video, but FFmpeg is not installed"
            )
        raise BadVideoError("probe", "no known container, and FFmpeg is not installed")


def create_decoder(name: str, **ffmpeg_settings) -> Decoder:
    external = FfmpegDecoder(**ffmpeg_settings)
    decoders = {"auto": AutoDecoder(external), "raw": RawDecoder(), "ffmpeg": external}
    if name not in decoders:
        raise ConfigError(f"unknown decoder {name!r}; choose from {sorted(decoders)}")
    return decoders[name]
