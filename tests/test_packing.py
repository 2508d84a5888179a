from __future__ import annotations

import uuid
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from framevec.encoders.colour import MeanColourEncoder
from framevec.encoders.linear import LinearGridEncoder
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED
from framevec.operators.encode import (
    NO_CELLS_REASON,
    INVALID_PIXELS_REASON,
    encode_frames,
)
from framevec.operators.packing import first_fit_decreasing
from framevec.plans.frame_tables import UNENCODABLE_FRAMES, store_packed_grids
from framevec.plans.ingest import Ingestion
from framevec.queries.archive import Archive
from framevec.queries.frames import pack_encoder_passes
from framevec.session import settings
from tests.support.builders import make_grid_encoder, make_pixels, table
from tests.support.compare import assert_rows_equal, collect_rows, check_and_drop_ids
from tests.support.plain import group_by


def make_frames_df(spark, sizes: list[tuple[int, int]]):
    rows = [
        dict(video_path="a", frame_no=i, height=h, width=w, pixels=make_pixels(i, h, w))
        for i, (h, w) in enumerate(sizes)
    ]
    return table(spark, "source_frames", rows)


def assert_well_packed(rows: list[tuple], budget: int) -> int:
    """Validate offsets, cell budget and packing efficiency; return the number of encoder passes."""
    passes = group_by(sorted(rows, key=lambda row: row[3]), lambda row: row[2]).values()
    max_frame_cells = max(
        (len(row[6]) for row in rows if len(row[6]) <= budget), default=0
    )
    n_underfilled = 0
    for frames in passes:
        end_offsets = list(accumulate(row[4] * row[5] for row in frames))
        assert [row[3] for row in frames] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] <= budget or len(frames) == 1
        n_underfilled += end_offsets[-1] + max_frame_cells <= budget
    assert n_underfilled <= 8 + len(passes) / 20
    return len(passes)


@given(st.lists(st.integers(1, 30)), st.integers(1, 25))
def test_first_fit_decreasing_assigns_each_item_once_and_fills_bins(sizes, budget):
    sizes = np.array(sizes, np.int64)
    bins = list(first_fit_decreasing(sizes, budget))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    for i, items in enumerate(bins):
        load = sizes[items].sum()
        assert load <= budget or len(items) == 1
        assert all(
            load + sizes[later_bin].min() > budget for later_bin in bins[i + 1 :]
        )


def test_packing_preserves_vectors_and_is_efficient(spark, archive):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        rows = collect_rows(pack_encoder_passes(spark, archive.folder))
    cells = [
        (*row[:2], *divmod(cell_index, row[5]), vector)
        for row in rows
        for cell_index, vector in enumerate(row[6])
    ]
    assert_rows_equal(cells, archive.embed_frame_table(), tolerance=0)
    assert_well_packed(rows, 1024)


def test_mixed_size_frames_use_near_minimum_encoder_calls(spark, database, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    class CountingEncoder(LinearGridEncoder):
        def packed_patches(self, images, grids):
            assert grids.tolist() == [
                [side // 2 for side in image.shape[:2]] for image in images
            ]
            (calls_dir / uuid.uuid4().hex).touch()
            return super().packed_patches(images, grids)

    sizes = [(height, width) for height in range(2, 22) for width in range(2, 22)] + [
        (40, 40)
    ]
    encoder = CountingEncoder(make_grid_encoder().weights, make_grid_encoder().bias)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        rows = collect_rows(
            store_packed_grids(database, make_frames_df(spark, sizes), encoder, 256)
        )
    min_calls = (
        sum(min(256, (height // 2) * (width // 2)) for height, width in sizes) / 256
    )
    assert len(rows) == len(sizes)
    assert (
        assert_well_packed(rows, 256)
        == len(list(calls_dir.iterdir()))
        <= 1.05 * min_calls + 8
    )


def test_unencodable_frames_are_quarantined_with_reason(spark, database):
    class FailingEncoder(LinearGridEncoder):
        def packed_patches(self, images, grids):
            if [3, 3] in grids.tolist():
                raise MemoryError("too much")
            return super().packed_patches(images, grids)

    frames_df = make_frames_df(spark, [(1, 9), (6, 6), *[(4, 4)] * 30])
    missing_pixels_df = table(
        spark, "source_frames", [dict(video_path="a", frame_no=-1, height=2, width=2)]
    )
    encoder = FailingEncoder(make_grid_encoder().weights, make_grid_encoder().bias)
    assert (
        store_packed_grids(
            database, frames_df.union(missing_pixels_df), encoder, 100
        ).count()
        == 30
    )
    reasons_df = database.read(UNENCODABLE_FRAMES.name).select("frame_no", "reason")
    assert_rows_equal(
        reasons_df,
        [
            (-1, INVALID_PIXELS_REASON),
            (0, NO_CELLS_REASON),
            (1, "MemoryError: too much"),
        ],
    )


def test_packed_ingestion_matches_unpacked(spark, awkward, database):
    archive = Archive(spark, awkward.folder)
    features = [PATCHES.name, POOLED.name]
    Ingestion(database, archive.encoder(), features, cell_budget=50).run(
        archive.videos()
    )
    for feature in features:
        stored_df = check_and_drop_ids(database.read(f"{feature}_collection"))
        assert_rows_equal(stored_df, awkward.ingested(feature))


def test_encoder_isolation_does_not_change_packing(spark):
    frames_df = make_frames_df(spark, [(2, 2), (4, 6), (8, 2)] * 4).coalesce(1)
    encoded_dfs = (
        encode_frames(
            frames_df,
            make_grid_encoder(),
            [PATCHES.name],
            cell_budget=12,
            isolated=isolated,
        )
        for isolated in (False, True)
    )
    assert collect_rows(next(encoded_dfs)) == collect_rows(next(encoded_dfs))


@pytest.mark.parametrize(
    ("encoder", "budget"), [(MeanColourEncoder(), 10), (make_grid_encoder(), 0)]
)
def test_invalid_packing_config_is_rejected(database, encoder, budget):
    with pytest.raises(ConfigError, match="packing"):
        Ingestion(database, encoder, [POOLED.name], cell_budget=budget)
