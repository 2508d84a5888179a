"""A small archive of edge cases. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from framevec.sources.tables import TABLE_COLUMNS
from tests.support.builders import (
    make_container,
    make_file_rows,
    timestamp_at,
    make_pixels,
    vector,
    make_video,
    make_video_stream,
)

LONGEST_PATH = "é" * 100 + "/" + "x" * 200 + "/" + "y" * 106 + ".mp4"
TOO_LONG_PATH = "z" + LONGEST_PATH
AUDIO_STREAM = {"codec_type": "audio", "start_time": "0.000000"}


def video_files() -> dict[str, bytes | None]:
    def make_header(duration="2.0", **stream_overrides) -> bytes:
        return make_container(
            {
                "format": {"duration": duration},
                "streams": [make_video_stream() | stream_overrides],
            }
        )

    valid_video = make_video([0, 0.5, 1, 1.5, 4], 5.5, seed=1)
    return {
        "a/plain.mp4": valid_video,
        "a/PLAIN.MP4": valid_video,
        "_hidden/.dot [1]{a}%20#=+.MoV": make_video(
            [0, 1], 2, height=5, width=7, seed=2
        ),
        "root.mkv": make_video(
            [-1.5, -0.25, 0.75], 4, start=-1.5, seed=3, before=[AUDIO_STREAM, None]
        ),
        "a/long.avi": make_video(
            np.arange(0, 150, 0.7), 151, height=2, width=2, seed=4
        ),
        "a/gap.mp4": make_video([0, 1100.5], 1103, height=2, width=3, seed=5),
        "a/early frame.mp4": make_video([0.25, 2.5, 3.5, 9], 3, start=2, seed=6),
        "a/late frames.mp4": make_video([7, 8], 3, seed=7),
        "a/under a second.mp4": make_video([0, 0.25], 0.5, seed=8),
        "a/single.mp4": make_video([0], 3, height=10, width=45, seed=9),
        "a/no frames.mp4": make_video([], 3, height=1080, width=1920),
        "a/thin.mp4": make_video([0, 1], 2, height=1, width=8, seed=10),
        "a/negative duration.mp4": make_video([0], -2, seed=11),
        LONGEST_PATH: make_video([0], 1, seed=12),
        TOO_LONG_PATH: make_video([0], 2, seed=13),
        "b/not a video.webm": make_video([0, 1, 2], 3, seed=14),
        "b/blank after.mp4 ": valid_video,
        "b/key twice.mp4": make_container(b'{"format": 1, ' + make_header()[9:]),
        "b.mp4/notes.txt": b"text",
        "bad/unreadable.mp4": None,
        "bad/empty.mp4": b"",
        "bad/only a mark.mp4": b"RVID",
        "bad/wrong mark.mp4": b"XVID" + valid_video[4:],
        "bad/huge header.mp4": b"RVID\xff\xff\xff\xff{}",
        "bad/cut header.mp4": valid_video[:40],
        "bad/cut frame.mp4": valid_video[:-1],
        "bad/tied times.mp4": make_video([0, 1, 1], 3),
        "bad/endless time.mp4": make_video([0, math.inf], 3),
        "bad/not utf-8.mp4": make_container(make_header()[8:-1] + b', "tag": "\xff"}'),
        "bad/trailing text.mp4": make_container(make_header()[8:] + b"} x"),
        "bad/audio only.mp4": make_container(
            {"format": {"duration": "2.0"}, "streams": [AUDIO_STREAM]}
        ),
        "bad/list.mp4": make_container(b"[]"),
        "bad/no duration.mp4": make_header("N/A"),
        "bad/nan duration.mp4": make_header("NaN"),
        "bad/no start.mp4": make_header(start_time=None),
        "bad/zero side.mp4": make_header(width=0),
        "bad/text side.mp4": make_header(width="6"),
        "bad/fraction side.mp4": make_header(height=4.5),
    }


def source_frames() -> list[dict]:
    recordings = {
        "cam/uneven": [(0, 0.5), (0.5, 0.5), (1, 0.5), (1.5, None), (4, 1.5)],
        "cam/ties": [
            (2, 1),
            (1, 1),
            (1, 1),
            (-0.0, 1),
            (0.0, 1),
            (-1.25, 1),
            (None, 9),
            (2, None),
        ],
        "cam/lingering": [(0, 30), (1, 0.5), (2, 4), (3, 0.25), (3.5, -1)],
        "cam/tenths": [(i / 10, 0.1) for i in range(31)],
        "cam/thirds": [(i / 3, None) for i in range(200)],
        "cam/far apart": [(-4097.5, 1), (-0.5, 1), (4200, 2)],
        "cam/untimed": [(None, None)],
        "still.png": [(0, None)],
    }
    rows = []
    for path, frames in recordings.items():
        for frame_no, (timestamp, duration) in enumerate(frames):
            height, width = [(4, 6), (3, 3), (1, 5), (10, 45), (4, 4), (6, 8)][
                len(rows) % 6
            ]
            row = dict(
                video_path=path, frame_no=frame_no, ts=timestamp, shown_for=duration
            )
            rows.append(
                row
                | dict(
                    height=height,
                    width=width,
                    pixels=make_pixels(len(rows), height, width),
                )
            )
    corruptions = [
        {"pixels": None},
        {"pixels": b"ab"},
        {"height": None},
        {"height": 0, "pixels": b""},
    ]
    for row, overrides in zip(
        rows[3::7], [*corruptions, {"height": -1, "width": -1, "pixels": b"abc"}]
    ):
        row.update(overrides)
    return rows + rows[:9] + rows[:1] * 50


def load_requests() -> list[dict]:
    choose = random.Random(7).choice
    playable_paths = list(video_files())[:16]
    recording_paths = sorted(
        {row["video_path"] for row in source_frames()} - {"cam/far apart"}
    )
    paths = [*playable_paths * 6, *recording_paths * 40]
    paths += [None, "unknown.mp4", "bad/cut frame.mp4", "bad/empty.mp4"] * 4
    rows = [
        dict(
            video_path=path,
            start_time=choose([None, None, -2, 0, 0.3, 1, 1, 2.5, 63.5]),
            end_time=choose([None, None, -1, 1, 2.9, 4, 130, 1e300]),
            fps=choose(
                [None, None, 0.3, 1, 1, 2.5, 3, 10, 29.97, 0, -1]
                if path != "a/gap.mp4"
                else [1]
            ),
            max_frames=choose([None, None, None, 1, 2, 4, 23, 0]),
            short_side=choose([None, None, None, 1, 3, 7, 7, 0]),
            size_divisible=choose([None, None, None, 1, 2, 2, 14, -1]),
            precise_time=choose([None, True, False]),
            temporal_factor=choose([None, None, None, 1, 3, 4, 0]),
        )
        for path in paths
    ]
    rows += [
        {"video_path": path}
        for path in (*playable_paths, *recording_paths, "cam/far apart")
    ]
    return [row | {"request_id": i - 5} for i, row in enumerate(rows)]


def feature_messages() -> list[dict]:
    def make_grid(seed: int, **overrides) -> dict:
        vectors = [vector(seed + offset) for offset in range(6)]
        return (
            dict(frame_id=0, grid_rows=2, grid_cols=3, embeddings=vectors) | overrides
        )

    def make_pooled(*seeds: int) -> dict:
        return {"frame_embeddings": [vector(seed) for seed in seeds]}

    invalid_vectors = [
        None,
        vector(1, 31),
        *([value, *vector(1, 31)] for value in (None, math.nan, -math.inf)),
    ]
    boundary_values = [
        1.00390625,
        1.01171875,
        65519.0,
        65520.0,
        2.0**-25,
        3 * 2.0**-25,
        1e-40,
        3.4e38,
    ]
    boundary_values += [
        -0.0,
        2.0**-134,
        math.nan,
        math.inf,
        None,
        -65520.0,
        2049.0,
        2051.0,
    ]
    patch_features = [
        ("a/plain.mp4", make_grid(10)),
        ("a/plain.mp4", make_grid(20, grid_rows=6, grid_cols=1)),
        ("a/plain.mp4", make_grid(30, grid_cols=4)),
        (LONGEST_PATH, make_grid(40, frame_id=32767)),
        *((path, make_grid(50)) for path in (None, TOO_LONG_PATH)),
        *(
            ("x.mp4", value)
            for value in (None, {}, make_grid(1, grid_rows=-2, grid_cols=-3))
        ),
        *(("x.mp4", make_grid(1, frame_id=frame_id)) for frame_id in (None, -1, 32768)),
        *(
            ("x.mp4", make_grid(1, grid_rows=size, grid_cols=size, embeddings=[]))
            for size in (None, 0, 65536)
        ),
        *(
            ("x.mp4", make_grid(1, embeddings=[*make_grid(1)["embeddings"][1:], vec]))
            for vec in invalid_vectors
        ),
    ]
    pooled_features = [
        *(
            ("a/plain.mp4", value)
            for value in (
                make_pooled(1, 2, 3),
                make_pooled(4),
                {"frame_embeddings": invalid_vectors},
            )
        ),
        *(
            ("a/long.avi", value)
            for value in (make_pooled(), make_pooled(5, 6), make_pooled())
        ),
        ("new.mp4", make_pooled(7, 8) | {"frame_id": 5, "grid_cols": 0}),
        *((path, make_pooled(9)) for path in (None, TOO_LONG_PATH)),
        ("root.mkv", make_grid(1)),
    ]
    token = vector(1, 16)
    hidden_states = [
        [[token] * 3] * 2,
        [],
        [[], []],
        [[token], None],
        [[token], []],
        [None, [None, boundary_values, []]],
    ]
    messages = [
        *(("video_embedding", *feature) for feature in patch_features),
        *(("video_embedding_pooling", *feature) for feature in pooled_features),
        *(
            ("token_embedding", "a/plain.mp4", {"hidden_states": states})
            for states in (*hidden_states, None)
        ),
        *(
            (name, None, make_grid(1))
            for name in ("Video_Embedding", "video_embedding ", "")
        ),
    ]
    rows = [
        dict(zip(("feature_name", "video_path", "feature_value"), message))
        | dict(message_id=i, queued_at=timestamp_at(-(i // 2)))
        for i, message in enumerate(messages)
    ]
    return rows + rows[::3]


def make_note_record(**overrides) -> dict:
    """Build a record matching the frame note collection schema, with optional overrides."""
    numeric_fields = dict(
        note_id=1,
        frame_id=3,
        rating=-128,
        plays=2**31 - 1,
        brightness=0.1,
        offset_seconds=4,
    )
    string_fields = dict(
        video_path="a.mp4", remark='"é"\n', spot="01Ab", sign_bits="00ff10A0"
    )
    array_fields = dict(
        marks=[], embeddings=[1, 1e-3, *vector(1, 30)], brain_vector=[1.01171875] * 8
    )
    object_fields = dict(extra={"a": [None, 2.5]}, sparse_vector={"10": 1, "9": -0.5})
    return (
        numeric_fields
        | string_fields
        | array_fields
        | object_fields
        | dict(reviewed=False, half_vector=[0.1, 7e4] * 4)
        | overrides
    )


def insert_records() -> list[dict]:
    values_by_field = {
        "note_id": [2**63 - 1, 2**63, 2**53, 2**53 + 1, 7, 7, 7, "7", None],
        "frame_id": [32767, 32768, -32768, 2.0, 2.5, True, [1]],
        "video_path": [LONGEST_PATH, TOO_LONG_PATH, 5, ""],
        "reviewed": ["true", 1],
        "brightness": ["0.5", True, 10**30, 1e-50],
        "remark": [5, {}, ""],
        "marks": [[1, -2], [1, 2.0], [2**31], [None], ["1"], [[1]], {}, "[]"],
        "extra": [None, False, "null", [], 0],
        "spot": ["", "abc", "0g", "ab\n", 12],
        "sign_bits": ["00ff10", "00ff10a0ff"],
        "embeddings": [
            [1] * 32,
            [1] * 31,
            [None] * 32,
            *([value] + [1.5] * 31 for value in (None, "1", True)),
        ],
        "sparse_vector": [
            {},
            {"-1": 1},
            {"1": "1"},
            {"1": None},
            {"": 1},
            {"1\n": 1},
            {"007": 2},
            [],
        ],
    }
    overrides = [
        {name: value} for name, values in values_by_field.items() for value in values
    ]
    payloads = [
        json.dumps(make_note_record(note_id=100 + i) | override)
        for i, override in enumerate(overrides)
    ]
    valid_json = json.dumps(make_note_record())
    payloads += [
        None,
        "",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        valid_json + ', "a": 1',
    ]
    payloads += [
        f" {valid_json}\n",
        valid_json.replace("plays", "Plays"),
        valid_json.replace("0.1", "NaN", 1),
    ]
    payloads += [
        '{"note_id": "first of two", ' + json.dumps(make_note_record(note_id=2))[1:]
    ]
    patch_record = dict(
        id="ignored",
        video_path="a.mp4",
        frame_id=0,
        row_idx=0,
        col_idx=0,
        embeddings=vector(1),
    )
    collection_names = ["video_embedding_collection"] * 2 + [
        "Video_Embedding_Collection",
        None,
    ]
    records = [("frame_note_collection", payload) for payload in payloads] + [
        (name, json.dumps(patch_record)) for name in collection_names
    ]
    return [
        dict(record_id=i, collection_name=name, record_json=payload)
        for i, (name, payload) in enumerate(records)
    ]


def _make_stored_rows(keys: list[tuple], columns: tuple[str, ...]) -> list[dict]:
    """Build one row per key, in order, including duplicate, scaled and zero vectors."""
    edge_case_vectors = {
        0: vector(0),
        1: [2 * value for value in vector(0)],
        2: [0.0] * 32,
    }
    return [
        dict(
            zip(columns, (*key, edge_case_vectors.get(i % 11, vector(i)))),
            id=i * 3 - 20,
        )
        for i, key in enumerate(keys)
    ]


_STORED_PATHS = [
    "a/plain.mp4",
    "a/PLAIN.MP4",
    "root.mkv",
    "a/thin.mp4",
    "a/no frames.mp4",
]
_STORED_PATHS += [
    "bad/cut frame.mp4",
    "removed.mp4",
    *(f"more/{char}.mp4" for char in "abcdé🎥～"),
]


def stored_patches() -> list[dict]:
    keys = list(product(_STORED_PATHS, range(3), range(3), range(3)))
    duplicate_keys = keys[:40] + keys[:1] * 30
    keys = [key for i, key in enumerate(keys) if i % 31 != 4] + duplicate_keys
    keys += [("holes.mp4", frame_id, 0, 0) for frame_id in (2, 3, 7, 32767)]
    return _make_stored_rows(
        keys, ("video_path", "frame_id", "row_idx", "col_idx", "embeddings")
    )


def stored_frames() -> list[dict]:
    keys = [
        *product(_STORED_PATHS, (0, 1, 3, 9)),
        *product(["a/long.avi"], [*range(140), 32767]),
    ]
    return _make_stored_rows(
        keys + keys[:6] + keys[:1] * 20, ("video_path", "frame_id", "frame_embeddings")
    )


def run_events() -> list[dict]:
    event_sequences = [
        [("start", 0), ("loaded", 1), ("finish", 300)],
        [
            ("start", -0.000001),
            ("start", 5),
            ("loaded", 6),
            ("loaded", 7),
            ("finish", 300),
        ],
        [("start", 599.999999), ("error", 600), ("error", 600), ("finish", 601)],
        [("start", -50), ("loaded", -49)],
        [("error", 3)],
        [("finish", 20)],
        [("finish", 1), ("start", 2), ("loaded", 3)],
        [("start", 9), ("loaded", 9), ("finish", 9), ("insert_error", 9), ("Error", 9)],
        [("error", 1300), ("start", 1290)],
    ]
    choose, rows = random.Random(3).choice, []
    for run_id, phase, path in product(
        ["run-1", "run-10", "run-9", "zz"], range(3), [*_STORED_PATHS, None]
    ):
        run_level_events = [("found", 0), ("found", 1), ("model_error", 2)]
        events = choose([*event_sequences, [], [], []]) if path else run_level_events
        for kind, seconds in events:
            event = dict(
                event_id=len(rows),
                run_id=run_id,
                phase=phase,
                video_path=path,
                event_kind=kind,
            )
            payload = dict(
                n_items=choose([None, 0, 3, 4]),
                detail=choose([None, "first", "second"]),
            )
            rows.append(
                event
                | payload
                | dict(
                    logged_at=timestamp_at(seconds), device=choose([None, "g0", "g1"])
                )
            )
    rows.append(
        dict(
            event_id=-1,
            run_id="idle",
            phase=0,
            event_kind="start",
            logged_at=timestamp_at(0),
        )
    )
    return rows + rows[::4]


def search_requests() -> list[dict]:
    vectors = [
        vector(0),
        vector(0),
        vector(500),
        vector(5),
        None,
        vector(1, 31),
        [0.0] * 32,
    ]
    vectors += [[value, *vector(1, 31)] for value in (None, math.nan, 3e38)]
    images = [
        (4, 6, make_pixels(1001)),
        (1, 9, make_pixels(1, 1, 9)),
        (4, 6, b"short"),
        (2, 2, make_pixels(3, 2, 2)),
    ]
    searches = product(vectors, [None, "", "a/", "a/P", "_", "nowhere"])
    return [
        dict(search_id=i, query_vector=query, path_prefix=prefix)
        | dict(zip(("height", "width", "pixels"), [*images, ()][i % 5]))
        for i, (query, prefix) in enumerate(searches)
    ]


def video_labels() -> list[dict]:
    return [
        dict(
            video_path=path,
            category=["day", "night", "day", None][i % 4],
            held_out=i % 5 == 0,
        )
        for i, path in enumerate([*_STORED_PATHS[:-1], "not stored.mp4"])
    ]


def write_archive(
    output_dir: Path, template_dir: Path, tables: dict[str, list[dict]]
) -> Path:
    """Write an archive with encoders and job configs from ``template_dir``; omitted tables are empty."""
    for name in TABLE_COLUMNS:
        filename = f"{name}.parquet"
        if name in ("encoders", "job_configs"):
            shutil.copyfile(template_dir / filename, output_dir / filename)
        else:
            rows = random.Random(1).sample(
                tables.get(name, []), len(tables.get(name, []))
            )
            pq.write_table(
                pa.Table.from_pylist(rows, pq.read_schema(template_dir / filename)),
                output_dir / filename,
            )
    return output_dir


def write_edge_case_archive(output_dir: Path, template_dir: Path) -> Path:
    builders = [
        source_frames,
        load_requests,
        feature_messages,
        insert_records,
        stored_patches,
    ]
    builders += [stored_frames, run_events, search_requests, video_labels]
    tables = {builder.__name__: builder() for builder in builders}
    return write_archive(
        output_dir,
        template_dir,
        tables | {"video_files": make_file_rows(video_files())},
    )
