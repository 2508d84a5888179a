"""Videos removed from the source folder are purged on request and re-ingested if restored."""

from __future__ import annotations

from pathlib import Path

import pytest
import yaml

from framevec import cli
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED
from framevec.plans import maintenance
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import LEDGER
from framevec.plans.removals import PURGED_VIDEOS, RemovalPolicy
from framevec.plans.retries import RetryPolicy
from framevec.sinks.clients import VectorStore
from framevec.sinks.database import Database
from framevec.sinks.folder_store import read_folder_store
from framevec.streaming.writers import ingest_changes
from tests.support.builders import (
    make_file_rows,
    make_grid_encoder,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal
from tests.test_job_files import COLOUR_COLLECTION, CUSTOM_ENCODER_ARGS, write_job_file
from tests.test_retries import HOPELESS, make_flaky_encoder

FILES = {f"{name}.mp4": make_video([0], 1) for name in "abc"}


def collect_video_paths(df) -> list[str]:
    return sorted(row.video_path for row in df.select("video_path").collect())


def test_removed_video_is_purged_from_collection_mirror_and_queue_then_reingested(
    spark, database, tmp_path, monkeypatch
):
    files = FILES | {
        "away/d.mp4": make_video([0], 1),
        "away/e.mp4": make_video([0], 1, height=HOPELESS),
    }
    root = write_files(tmp_path / "videos", files)
    store_path = str(tmp_path / "store")
    ingestion = Ingestion(
        database,
        make_flaky_encoder(tmp_path),
        [POOLED.name],
        export=VectorStore("folder", {"path": store_path}, writers=1),
        retries=RetryPolicy(pause_seconds=3600),
        removals=RemovalPolicy(purge=True, max_share=0.5),
    )
    ingest_changes(root, ingestion)
    assert collect_video_paths(database.read(ingestion.queue.table.name)) == [
        "away/e.mp4"
    ]

    # Simulate a crash right after the purge, before the scan is saved.
    Path(root, "away").rename(tmp_path / "away")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingestion, "run", lambda *_: 1 / 0)
        ingest_changes(root, ingestion)
    assert collect_video_paths(database.read(COLOUR_COLLECTION.name)) == list(FILES)
    assert collect_video_paths(
        read_folder_store(spark, store_path, COLOUR_COLLECTION)
    ) == list(FILES)
    assert ingestion.queue.next_due(database.snapshot()) is None

    (tmp_path / "away").rename(Path(root, "away"))
    ingest_changes(root, ingestion)
    assert collect_video_paths(
        read_folder_store(spark, store_path, COLOUR_COLLECTION)
    ) == sorted([*FILES, "away/d.mp4"])
    assert database.read(LEDGER.name).count() == len(files) + 2


def test_purge_rejects_emptied_folder_and_is_disabled_by_default(database, tmp_path):
    root = write_files(tmp_path / "videos", FILES)
    purging_ingestion = Ingestion(
        database, make_grid_encoder(), [POOLED.name], removals=RemovalPolicy(purge=True)
    )
    ingest_changes(root, purging_ingestion)
    for path in FILES:
        Path(root, path).rename(tmp_path / path)
    version = database.snapshot().version
    with pytest.raises(ConfigError, match="3 of 3 videos are gone"):
        ingest_changes(root, purging_ingestion)
    with pytest.raises(ConfigError, match="skip_unreadable"):
        ingest_changes(root, purging_ingestion, skip_unreadable=True)
    assert database.snapshot().version == version
    ingest_changes(root, Ingestion(database, make_grid_encoder(), [POOLED.name]))
    assert collect_video_paths(database.read(POOLED.collection_name)) == list(FILES)


@pytest.mark.parametrize("mode", ["resume", "refresh"])
def test_video_restored_after_purge_is_reencoded_once(spark, database, mode):
    videos = table(spark, "video_files", make_file_rows(FILES))
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name, PATCHES.name])
    ingestion.run(videos, mode)
    remaining_videos = videos.where("video_path <> 'b.mp4'")
    maintenance.purge_removed(database, [POOLED.collection_name], remaining_videos)
    purged_df = database.read(PURGED_VIDEOS.name).select("collection", "video_path")
    assert_rows_equal(purged_df, [(POOLED.collection_name, "b.mp4")])

    assert collect_video_paths(ingestion.run(videos, mode).outcomes()) == ["b.mp4"]
    assert ingestion.run(videos, mode).outcomes().isEmpty()
    assert collect_video_paths(database.read(POOLED.collection_name)) == list(FILES)
    assert database.read(PATCHES.collection_name).count() == 6 * len(FILES)


def test_cli_purge_enforces_max_share_and_same_input_folder(spark, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    job_file = tmp_path / "job.yaml"
    run_args = (
        write_job_file(tmp_path, type="folder", path=store_path) + CUSTOM_ENCODER_ARGS
    )
    write_files(tmp_path / "videos", {"c.mp4": make_video([0], 1)})
    assert cli.main(run_args) == 0
    (tmp_path / "videos" / "_new").rename(tmp_path / "away")
    base_config = yaml.safe_load(job_file.read_text())
    lenient_policy = {"max_share": 1}

    def run_purge(**overrides) -> tuple[int, str]:
        job_file.write_text(yaml.safe_dump(base_config | overrides))
        capsys.readouterr()
        return cli.main(["purge", *run_args[1:]]), "".join(capsys.readouterr())

    exit_code, output = run_purge()
    assert exit_code == 2 and "1 of 2 videos are gone" in output
    exit_code, output = run_purge(
        removals=lenient_policy, video_input={"path": str(tmp_path / "away")}
    )
    assert exit_code == 2 and "another input" in output
    for count in (1, 0):
        exit_code, output = run_purge(removals=lenient_policy)
        assert exit_code == 0 and f"phase 0: {count} videos purged" in output
    assert collect_video_paths(
        Database(spark, f"{tmp_path}/out/main").read(COLOUR_COLLECTION.name)
    ) == ["c.mp4"]
    assert collect_video_paths(
        read_folder_store(spark, store_path, COLOUR_COLLECTION)
    ) == ["c.mp4"]


@pytest.mark.parametrize(
    "options", [{"purge": "no"}, {"max_share": 25}, {"max_share": -0.1}]
)
def test_rejects_invalid_removal_policy(options):
    with pytest.raises(ConfigError):
        RemovalPolicy(**options)
