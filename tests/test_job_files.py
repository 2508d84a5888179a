from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
import yaml
from pyspark.sql.streaming import StreamingQuery

from framevec import cli
from framevec.encoders import EncoderCatalog
from framevec.encoders.colour import MeanColourEncoder
from framevec.encoders.pretrained import ClipEncoder, NavitEncoder
from framevec.errors import ConfigError, SchemaMismatchError
from framevec.features import PATCHES, POOLED
from framevec.plans.config import JobConfig, database_path
from framevec.plans.declarations import create_declared_collections
from framevec.plans.phases import run_job
from framevec.queries.archive import Archive
from framevec.sinks.database import Database
from framevec.sinks.folder_store import read_folder_store
from framevec.sources.folder import scan_videos
from tests.support.builders import make_video, write_files
from tests.support.compare import assert_rows_equal, collect_rows

COLOUR_COLLECTION = POOLED.collection(3)
CUSTOM_ENCODER_ARGS = [
    "--encoder",
    "colour",
    "framevec.encoders.colour:MeanColourEncoder",
]


def write_job_file(folder: Path, model=(), video_input=(), **db) -> list[str]:
    # The broken file is made up for the tests.
    files = {"_new/a.MP4": make_video([0, 1], 2), "b.mkv": b"junk", "notes.txt": b""}
    collections = [
        {"name": it.name, "fields": [dict(vars(field)) for field in it.fields.values()]}
        for it in (COLOUR_COLLECTION, PATCHES.collection(3))
    ]
    usual = {
        "name": "colour",
        "path": "unused",
        "source": "folder",
        "features": [POOLED.name],
    }
    phase = {
        "model": usual | dict(model),
        "db": {"name": "main", "collections": collections, **db},
    }
    source = {"path": write_files(folder / "videos", files), **dict(video_input)}
    job = {"video_input": source, "phases": [phase]}
    (folder / "job.yaml").write_text(
        yaml.safe_dump(job | {"gpus": ["cpu"], "threads_per_gpu": 2})
    )
    return [
        "run",
        "--config_path",
        str(folder / "job.yaml"),
        "--warehouse",
        str(folder / "out"),
    ]


def test_the_command_line_runs_resumes_shows_and_compacts(spark, tmp_path, capsys):
    run = write_job_file(tmp_path) + CUSTOM_ENCODER_ARGS
    database = str(tmp_path / "out" / "main")

    def output_of(*arguments: str) -> str:
        assert cli.main(arguments) == 0
        return capsys.readouterr().out

    assert output_of(*run) == "phase 0: 1 done, 1 probe\nall 1 phases finished\n"
    assert output_of(*run).startswith("phase 0: 1 probe\n")
    output_of(*run, "--mode", "append")
    assert output_of("preview", database, POOLED.name).count("_new/a.MP4") == 4
    output_of("compact", database, POOLED.name)
    assert output_of("preview", database, POOLED.name).count("_new/a.MP4") == 2
    assert output_of("report", database).count("run-") == 3
    assert cli.main(["preview", database, "token_embedding"]) == 2


def test_the_command_line_queries_a_folder_without_storing_it(spark, tmp_path, capsys):
    job = write_job_file(tmp_path, {"features": [POOLED.name, PATCHES.name]})
    sql = ["sql", *job[1:3], *CUSTOM_ENCODER_ARGS]
    output = str(tmp_path / "patches")
    assert (
        cli.main([*sql, "SELECT video_path, status FROM samples WHERE status <> 'ok'"])
        == 0
    )
    assert "b.mkv| probe" in capsys.readouterr().out
    columns = ", ".join([*PATCHES.place, PATCHES.vector_column])
    statement = f"SELECT {columns} FROM {PATCHES.name} WHERE ts >= 1"
    assert cli.main([*sql, statement, "--output", output]) == 0
    assert not (tmp_path / "out").exists()
    assert cli.main(job + CUSTOM_ENCODER_ARGS) == 0
    stored = Database(spark, str(tmp_path / "out" / "main")).read(
        PATCHES.collection_name
    )
    assert_rows_equal(
        spark.read.parquet(output),
        collect_rows(stored.where("frame_id = 1").drop("id")),
    )


def test_the_command_line_follows_a_folder_with_all_phases(
    spark, tmp_path, monkeypatch
):
    follow = [
        "follow",
        *write_job_file(tmp_path)[1:],
        *CUSTOM_ENCODER_ARGS,
        "--every",
        "1 hour",
    ]
    job = yaml.safe_load((tmp_path / "job.yaml").read_text())
    first = job["phases"][0]
    job["phases"].append(
        first | {"model": first["model"] | {"features": [PATCHES.name]}}
    )
    (tmp_path / "job.yaml").write_text(yaml.safe_dump(job))
    wait = StreamingQuery.awaitTermination
    scans = Mock(wraps=scan_videos)

    def wait_for_one_trigger(query: StreamingQuery) -> None:
        assert any(wait(query, 0.2) or query.recentProgress for _ in range(1000))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", wait_for_one_trigger)
    for module in ("streaming.writers", "plans.manifests"):
        monkeypatch.setattr(f"framevec.{module}.scan_videos", scans)
    for landed in ({}, {"c.mp4": make_video([0], 1)}):
        write_files(tmp_path / "videos", landed)
        assert cli.main(follow) == 0
    database = Database(spark, str(tmp_path / "out" / "main"))
    assert [database.read(it.collection_name).count() for it in (POOLED, PATCHES)] == [
        3,
        18,
    ]
    assert scans.call_count == 2 and not spark.streams.active


def test_a_timeout_reaches_the_encoder_and_is_no_part_of_the_model(tmp_path):
    def phase_with(**model):
        write_job_file(tmp_path, model)
        return JobConfig.from_text((tmp_path / "job.yaml").read_text()).phases[0]

    catalog = EncoderCatalog()
    catalog.register("colour", MeanColourEncoder())
    assert phase_with(timeout_seconds=30).encoder(catalog).timeout_seconds == 30
    assert phase_with().encoder(catalog).timeout_seconds is None
    assert phase_with(timeout_seconds=30).model == phase_with().model
    with pytest.raises(ConfigError, match="timeout"):
        phase_with(timeout_seconds="soon").encoder(catalog)


def test_an_added_feature_is_made_for_finished_videos_too(spark, tmp_path):
    assert cli.main(write_job_file(tmp_path) + CUSTOM_ENCODER_ARGS) == 0
    both = write_job_file(tmp_path, model={"features": [POOLED.name, PATCHES.name]})
    assert cli.main(both + CUSTOM_ENCODER_ARGS) == 0
    database = Database(spark, str(tmp_path / "out" / "main"))
    assert [database.read(it.collection_name).count() for it in (POOLED, PATCHES)] == [
        2,
        12,
    ]


def test_another_model_folder_or_sampling_is_never_taken_for_finished(
    spark, tmp_path, capsys
):
    assert cli.main(write_job_file(tmp_path) + CUSTOM_ENCODER_ARGS) == 0
    other = {
        "path": write_files(
            tmp_path / "other", {"_new/a.MP4": make_video([0, 1, 2], 3)}
        )
    }
    changes = {
        "model": {"model": {"cell_side": 1}},
        "sampling": {"video_input": {"sampling": {"fps": 2}}},
        "input": {"video_input": other},
    }
    for name, change in changes.items():
        run = write_job_file(tmp_path, **change) + CUSTOM_ENCODER_ARGS
        assert cli.main(run) == 2 and f"another {name}" in capsys.readouterr().err
    assert cli.main([*run, "--mode", "replace"]) == cli.main(run) == 0
    assert "nothing to do" in capsys.readouterr().out
    assert (
        Database(spark, str(tmp_path / "out" / "main"))
        .read(COLOUR_COLLECTION.name)
        .count()
        == 3
    )


def test_a_missing_ffmpeg_fails_the_job(spark, tmp_path):
    run = write_job_file(
        tmp_path, video_input={"ffmpeg": {"ffprobe": ["no-such-program"]}}
    )
    # Made up for the test: only the first bytes of an MP4 file.
    write_files(tmp_path / "videos", {"real.mp4": b"\0\0\0\x18ftypmp42"})
    with pytest.raises(Exception, match="FFmpeg is not installed"):
        cli.main(run + CUSTOM_ENCODER_ARGS)


def broken_encoder() -> MeanColourEncoder:
    class Broken(MeanColourEncoder):
        def patches(self, pictures):
            raise RuntimeError("no kernel for this device")

    return Broken()


def test_an_encoder_that_fails_on_every_frame_is_no_success(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                *write_job_file(tmp_path),
                "--encoder",
                "colour",
                f"{__name__}:broken_encoder",
            ]
        )
        == 1
    )
    printed = capsys.readouterr()
    assert not printed.out and "no kernel for this device" in printed.err


def test_a_phase_with_an_external_sink_delivers_its_rows(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    assert (
        cli.main(
            write_job_file(tmp_path, type="folder", path=store) + CUSTOM_ENCODER_ARGS
        )
        == 0
    )
    stored = Database(spark, str(tmp_path / "out" / "main")).read(
        COLOUR_COLLECTION.name
    )
    assert_rows_equal(
        read_folder_store(spark, store, COLOUR_COLLECTION).select(stored.columns),
        collect_rows(stored),
    )
    assert (
        cli.main(
            ["preview-store", "--config-path", f"{tmp_path}/job.yaml", POOLED.name]
        )
        == 0
    )
    assert capsys.readouterr().out.count("_new/a.MP4") == 2


def test_a_job_file_appends_to_a_store_that_makes_keys_and_downloads_it(
    spark, tmp_path, capsys
):
    sink = {"type": "folder", "path": str(tmp_path / "store")}
    assert (
        cli.main(
            write_job_file(tmp_path, **sink, delivery="at_least_once")
            + CUSTOM_ENCODER_ARGS
        )
        == 0
    )
    assert cli.main(write_job_file(tmp_path, **sink) + CUSTOM_ENCODER_ARGS) == 2
    assert "needs the delivery at_least_once" in capsys.readouterr().err
    copy = str(tmp_path / "copy")
    assert (
        cli.main(
            ["download", "--config-path", f"{tmp_path}/job.yaml", copy, POOLED.name]
        )
        == 0
    )
    stored = Database(spark, str(tmp_path / "out" / "main")).read(
        COLOUR_COLLECTION.name
    )
    assert_rows_equal(
        Database(spark, copy).read(COLOUR_COLLECTION.name).drop("id"),
        collect_rows(stored.drop("id")),
    )


def test_the_command_line_reports_no_success_for_an_unknown_model(
    spark, tmp_path, capsys
):
    assert cli.main(write_job_file(tmp_path)) == 2
    printed = capsys.readouterr()
    assert not printed.out and "unknown model 'colour'" in printed.err


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("bad_model", "unknown model"),
        ("bad_feature", "unknown feature"),
        ("bad_sink", "unknown sink type"),
        ("bad_route", "to be declared"),
        ("bad_fields", "unknown dtype"),
    ],
)
def test_a_faulty_job_file_is_refused_before_any_work(
    spark, sample_dir, tmp_path, name, complaint
):
    archive = Archive(spark, str(sample_dir))
    with pytest.raises(ConfigError, match=complaint):
        config = archive.config(name)
        run_job(
            spark,
            config,
            str(tmp_path),
            encoders=archive.encoders(),
            videos=archive.videos(),
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "text", ["", "[1", "phases: []", "video_input: {path: x}\nphases: [3]"]
)
def test_a_malformed_job_file_is_refused(text):
    with pytest.raises(ConfigError):
        JobConfig.from_text(text)


@pytest.mark.parametrize("name", ["..", "a/b", ""])
def test_a_database_name_cannot_leave_the_warehouse(name):
    with pytest.raises(ConfigError):
        database_path("/warehouse", name)


def test_the_example_job_file_is_sound():
    text = (Path(__file__).parents[1] / "examples" / "two-phases.yaml").read_text()
    phases = JobConfig.from_text(text).phases
    encoders = [
        EncoderCatalog().get(it.model_name, **it.model_options) for it in phases
    ]
    assert list(map(type, encoders)) == [NavitEncoder, ClipEncoder]
    assert [it.trust_remote_code for it in encoders] == [True, False]
    assert phases[0].export is None
    assert (phases[1].export.writers, phases[1].export.batch_size) == (4, 500)


def test_the_example_in_the_readme_works(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    folder = write_files(
        tmp_path / "videos", {"a.mp4": make_video([0, 1], 2), "empty.mp4": b""}
    )
    names = {"spark": spark, "warehouse": str(tmp_path), "folder": folder}
    exec(readme.split("```python")[1].split("```")[0], names)
    assert (names["vectors"].count(), names["failures"].count()) == (2, 1)


def test_exactly_the_sound_collections_are_created(spark, sample_dir, tmp_path):
    configs = Archive(spark, str(sample_dir)).table("job_configs")
    for _ in range(2):
        create_declared_collections(configs, str(tmp_path))
    partly_faulty = Database(spark, str(tmp_path / "trial_e")).snapshot()
    assert (partly_faulty.table_names, partly_faulty.version) == (
        ["video_embedding_collection"],
        1,
    )
    notes = Database(spark, str(tmp_path / "imports")).read("frame_note_collection")
    assert (
        notes.isEmpty()
        and len({column.metadata["dtype"] for column in notes.schema}) == 17
    )


def test_a_declaration_that_contradicts_the_warehouse_is_refused(
    spark, sample_dir, tmp_path
):
    Database(spark, str(tmp_path / "wide")).create(COLOUR_COLLECTION)
    with pytest.raises(SchemaMismatchError):
        create_declared_collections(
            Archive(spark, str(sample_dir)).table("job_configs"), str(tmp_path)
        )
