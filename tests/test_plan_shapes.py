"""Query plan checks for column pruning, predicate pushdown and shuffles."""

from __future__ import annotations

import re

import pytest

from framevec.features import PATCHES, POOLED
from framevec.operators.encode import encode_frames, explode_vectors
from framevec.queries import monitoring, stored, videos, writing
from framevec.retrieval.search import TopKSpec, exact_search
from framevec.sources.decode import sample_videos
from framevec.sources.folder import scan_videos
from framevec.sources.tables import read_table
from tests.support.builders import make_grid_encoder, table, vector
from tests.support.plans import get_query_plan


@pytest.mark.parametrize(
    ("job", "unread", "n_shuffles"),
    [
        (videos.probe_videos, "modified_at", 0),
        (videos.estimate_ingest_volume, "modified_at", 1),
        (stored.find_missing_patches, "embeddings", 3),
        (stored.reconcile_log_with_store, "embeddings", 4),
        (monitoring.list_pending_videos, "file_bytes", 3),
        (monitoring.ingest_report, "detail", 3),
        (monitoring.device_throughput, "detail", 2),
        (writing.cast_half_precision, "frame_embeddings", 1),
    ],
)
def test_jobs_prune_columns_and_limit_shuffles(
    spark, sample_dir, job, unread, n_shuffles
):
    plan = get_query_plan(job(spark, str(sample_dir)))
    assert not any(unread in schema for schema in re.findall("ReadSchema: (.*)", plan))
    assert (
        plan.count(") Exchange") <= n_shuffles
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_feature_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(writing.explode_token_messages(spark, str(sample_dir)))
    assert "EqualTo(feature_name,token_embedding)" in plan


def test_search_path_prefix_is_pushed_down(spark, sample_dir):
    search_requests = [
        {"search_id": 1, "query_vector": vector(0), "path_prefix": "news/"}
    ]
    frames = read_table(spark, sample_dir, "stored_frames")
    top_k_spec = TopKSpec(POOLED.vector_column, POOLED.place)
    results_df = exact_search(
        frames, table(spark, "search_requests", search_requests), top_k_spec
    )
    assert "StringStartsWith(video_path,news/)" in get_query_plan(results_df)


def test_folder_ingestion_does_not_shuffle_pixels_or_vectors(spark, tmp_path):
    frames = sample_videos(scan_videos(spark, str(tmp_path)))
    plan = get_query_plan(
        explode_vectors(encode_frames(frames, make_grid_encoder(), [PATCHES.name]))
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "pixels" in columns or "vector" in columns for columns in shuffle_inputs
    )
