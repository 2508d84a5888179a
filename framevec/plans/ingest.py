"""The main job: sample videos, encode the samples, and commit the features with their records."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.resource import ResourceProfile
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from framevec.encoders import Encoder
from framevec.encoders.health import should_retry_with_isolation
from framevec.errors import ConfigError
from framevec.features import Feature, get_feature
from framevec.functions.vectors import all_finite
from framevec.operators.encode import (
    validate_cell_budget,
    encode_frames,
    explode_vectors,
)
from framevec.plans import ledger
from framevec.plans.ledger import AUDIT_TABLES, LEDGER, NOTES, REJECTED_ROWS, RUN_EVENTS
from framevec.plans.manifests import manifest_table
from framevec.plans.pending import PendingVideos, valid_since
from framevec.plans.removals import RemovalPolicy, purge_videos, read_purges
from framevec.plans.retries import RetryPolicy, RetryQueue
from framevec.schema import DENSE_VECTOR_TYPES, Collection
from framevec.session import task_slots
from framevec.sinks.clients import VectorStore
from framevec.sinks.database import ROUTE_COLUMN, Database, Snapshot, Transaction
from framevec.sinks.export import export_collection, exporting
from framevec.sources.decode import SamplingConfig, sample_videos, explode_repeats
from framevec.sources.decoders import Decoder

log = logging.getLogger(__name__)

INPUT_BYTES_PER_TASK = 32 << 20
MAX_TASKS = 200_000
# By default a wave keeps every slot busy with this many tasks before it is committed.
TASKS_PER_SLOT_AND_WAVE = 8


class EncoderStats(NamedTuple):
    """How many videos got rows, and on how many the encoder failed."""

    n_served: int
    n_failed: int


class KeyRange(NamedTuple):
    column: str
    first: int
    stop: int


@dataclass(frozen=True)
class IngestRun:
    """A finished run: its name, and the range of keys that it used in each collection.

    ``encoder_failed`` says that the encoder failed on some videos, and that no video got rows.
    """

    database: Database
    run_id: str
    phase: int
    keys: dict[str, KeyRange]
    encoder_failed: bool

    def wrote(self, collection: str) -> Column:
        """Whether this run wrote a row of ``collection``."""
        column, first, stop = self.keys[collection]
        return F.col(column).between(first, stop - 1)

    def rows(self, collection: str) -> DataFrame:
        return self.database.read(collection).where(self.wrote(collection))

    def outcomes(self) -> DataFrame:
        """This run's part of the ledger."""
        is_own = (F.col("run_id") == self.run_id) & (F.col("phase") == self.phase)
        return self.database.read(LEDGER.name).where(is_own)


def _validate_target_collection(
    feature: Feature, collection: Collection, encoder: Encoder
) -> None:
    supplied = {field.name for field in collection.supplied_fields}
    offered = {*feature.place, feature.vector_column}
    key = collection.fields.get(collection.auto_key)
    if supplied != offered or key is None or key.dtype != "INT64":
        raise ConfigError(
            f"{collection.name!r} needs an automatic INT64 key and {sorted(offered)}"
        )
    if not all(collection.fields[name].integer_limit for name in feature.place[1:]):
        raise ConfigError(
            f"{collection.name!r} needs integer dtypes for {feature.place[1:]}"
        )
    vector = collection.fields[feature.vector_column]
    if vector.dtype not in DENSE_VECTOR_TYPES or encoder.dim not in (None, vector.dim):
        raise ConfigError(
            f"{collection.name!r} cannot hold the encoder's vectors in {vector}"
        )


def _rejection_reason(feature: Feature, collection: Collection) -> Column:
    """Why a row cannot be stored. A wrong width is wrong for all rows, so it stops the job."""
    vector = F.col(feature.vector_column)
    dim = feature.dim_in(collection)
    complaint = (
        f"the encoder gives vectors of width %d, but {collection.name} needs {dim}"
    )
    return (
        F.when(
            F.size(vector) != dim,
            F.raise_error(F.format_string(complaint, F.size(vector))),
        )
        .when(collection.violation().isNull(), None)
        .when(all_finite(vector), collection.violation())
        .otherwise(ledger.NOT_FINITE_REASON)
    )


def _task_count(spark: SparkSession, n_bytes: float) -> int:
    """Enough tasks to keep each one short, in a multiple of those that can run at once."""
    slots = task_slots(spark)
    return slots * max(1, round(min(n_bytes / INPUT_BYTES_PER_TASK, MAX_TASKS) / slots))


class Ingestion:
    """One encoder and its features, applied to videos and stored in one database.

    ``videos`` is a folder manifest or a table with ``file_bytes``. Each video is decoded once and
    each frame encoded once, whatever the features, and the rows go straight to their collections.
    A bad video is recorded and stops nothing. An encoder that cannot load or has the wrong width,
    or a failed write, fails the job and commits nothing of its wave. Mistakes in the arguments are
    refused before any work.

    Work is committed in waves of about ``wave_bytes`` of video. A wave is passed on to ``export``
    while the next is encoded, and a third does not begin until the store has all of the first.
    ``origin`` says in JSON values what else the rows depend on, such as the model and the input
    folder. It is recorded with the features and the sampling, and later runs are held against it.

    Continuous ingestion gives a video on which the encoder fails further tries, by ``retries``, and
    treats one that leaves the folder by ``removals``. For ``cell_budget`` and ``profile``, see
    :func:`framevec.operators.encode.encode_frames`.
    """

    def __init__(
        self,
        database: Database,
        encoder: Encoder,
        features: Sequence[str],
        collections: Sequence[Collection] | None = None,
        *,
        phase: int = 0,
        decoder: Decoder | None = None,
        sampling: SamplingConfig = SamplingConfig(),
        wave_bytes: int | None = None,
        export: VectorStore | None = None,
        origin: Mapping[str, Any] | None = None,
        retries: RetryPolicy = RetryPolicy(),
        removals: RemovalPolicy = RemovalPolicy(),
        cell_budget: int | None = None,
        profile: ResourceProfile | None = None,
    ):
        if wave_bytes is not None and wave_bytes < 1:
            raise ConfigError("wave_bytes must be positive")
        encoder.check_features(features)
        validate_cell_budget(encoder, cell_budget)
        wanted = [get_feature(name) for name in features]
        if collections is None:
            collections = [feature.collection(encoder.dim) for feature in wanted]
        self.targets = {
            feature: feature.find_collection(collections) for feature in wanted
        }
        for feature, collection in self.targets.items():
            _validate_target_collection(feature, collection, encoder)
        self.collections = list(self.targets.values())
        self.collection_names = [collection.name for collection in self.collections]
        limits = {
            collection.fields["frame_id"].integer_limit
            for collection in self.collections
        }
        if len(limits) > 1:
            raise ConfigError(
                "the collections of one phase must declare frame_id alike"
            )
        (self._frame_limit,) = limits
        self.database = database
        self.encoder = encoder
        self.phase = phase
        self.decoder = decoder
        self.sampling = sampling
        self.export = export
        self.features = list(features)
        self.queue = RetryQueue(phase, retries)
        self.removals = removals
        self.manifest = manifest_table(f"folder_manifest_{phase}")
        self.cell_budget = cell_budget
        self.profile = profile
        usual_wave = (
            TASKS_PER_SLOT_AND_WAVE * INPUT_BYTES_PER_TASK * task_slots(database.spark)
        )
        self.wave_bytes = wave_bytes or usual_wave
        recipe = {
            "features": list(features),
            "sampling": vars(sampling),
            **(origin or {}),
        }
        self._recipe = json.loads(json.dumps(recipe, default=str))
        self._memo = f"phase-{phase}"
        self._keys_memo = f"{self._memo}-keys"

    def run(
        self, videos: DataFrame, mode: str = "append", run_id: str | None = None
    ) -> IngestRun:
        """Ingest ``videos``. ``mode`` says what to do about earlier runs of this phase.

        * ``append`` encodes every video and leaves all stored rows alone.
        * ``replace`` encodes every video.
        * ``resume`` skips the videos that the run log calls finished.
        * ``refresh`` skips only those that were finished after the file was last modified.
        * ``follow`` skips those that were tried, with any outcome, after it was last modified. It
          is the mode of continuous ingestion, and also tries the waiting videos that are due.

        In all modes but the first, a video that is encoded to its end loses its old rows in the
        commit that adds the new ones. No mode skips a video that is back after a purge. A stop
        loses one wave at most.
        """
        run_id = run_id or ledger.new_run_id(self.database.snapshot())
        recipe = self.recipe_for(mode, run_id)
        self.create_tables()
        snapshot = self.database.snapshot()
        events = snapshot.read(RUN_EVENTS.name).where(F.col("phase") == self.phase)
        purges = read_purges(snapshot, self.collection_names)
        pending = PendingVideos(videos, events, mode, recipe["valid_since"], purges)
        log.info(
            "found %d videos, of which %d are to be encoded",
            pending.n_found,
            pending.count,
        )
        n_waves = pending.n_waves(self.wave_bytes)
        tasks = _task_count(videos.sparkSession, pending.n_bytes / n_waves)
        first_keys = self._next_keys()
        tallies = []
        retrying = mode == "follow"
        stale = {} if mode == "append" else self._stale_paths_of_run(pending, n_waves)
        # A folder is followed all day, so finding nothing new is not worth a line in the log.
        for wave in pending.waves(n_waves if pending.count or not retrying else 0):
            last_wave_out = self.passing_on() if tallies else nullcontext()
            with last_wave_out, self.database.transaction() as transaction:
                transaction.memos[self._memo] = recipe
                options = {
                    "n_found": None if tallies else pending.n_found,
                    "tasks": tasks,
                }
                tallies.append(
                    self.write(transaction, wave, run_id, stale, retrying, **options)
                )
            log.info("committed wave %d of %d", len(tallies), n_waves)
        self.pass_on()
        if retrying:
            self.retry_due(replace=True)
        keys = {
            it.name: KeyRange(it.auto_key, first, stop)
            for it, first, stop in zip(self.collections, first_keys, self._next_keys())
        }
        failed = any(it.n_failed for it in tallies) and not any(
            it.n_served for it in tallies
        )
        return IngestRun(self.database, run_id, self.phase, keys, failed)

    def recipe_for(self, mode: str, run_id: str) -> dict[str, Any]:
        """What a run would record about itself. One that contradicts the last run is refused."""
        recorded = self.database.snapshot().memos.get(self._memo)
        since = valid_since(recorded, self._recipe, mode, run_id)
        return (recorded or {}) | self._recipe | {"valid_since": since}

    def pass_on(self) -> None:
        """Bring the external store, if there is one, up to date with what is committed."""
        for collection in self.collections if self.export else ():
            export_collection(self.database, collection, self.export)

    def passing_on(self) -> AbstractContextManager[None]:
        """Like :meth:`pass_on`, but beside the work of a block instead of ahead of it."""
        if not self.export:
            return nullcontext()
        return exporting(self.database, self.collections, self.export)

    def _next_keys(self) -> list[int]:
        snapshot = self.database.snapshot()
        return [snapshot.next_key(collection) for collection in self.collections]

    def create_tables(self) -> None:
        self.database.create(*self.collections, *AUDIT_TABLES, REJECTED_ROWS)

    def retry_due(self, replace: bool = False) -> None:
        """Try the waiting videos whose pause is over. With ``replace``, they lose earlier rows."""
        snapshot = self.database.snapshot()
        for videos in self.queue.due_waves(snapshot, self.wave_bytes):
            run_id = ledger.new_run_id(snapshot)
            stale = self._stale_paths() if replace else {}
            with self.database.transaction() as transaction:
                self.write(transaction, videos, run_id, stale, retrying=True)
            self.pass_on()

    def finish_retries(self, replace: bool = False) -> None:
        """Sit out the pauses and try again, until every waiting video is stored or given up."""
        while (due := self.queue.next_due(self.database.snapshot())) is not None:
            time.sleep(max(0.0, due - time.time()))
            self.retry_due(replace)

    def purge(self, videos: DataFrame) -> None:
        """Drop ``videos`` from the collections, the retry queue and the manifest in one commit."""
        paths = videos.select("video_path")
        with self.database.transaction() as transaction:
            purge_videos(transaction, self.collection_names, paths)
            self.queue.release(transaction, paths)
            if transaction.has_table(self.manifest.name):
                transaction.delete(self.manifest.name, paths)
        self.pass_on()

    def _wrote_all_rows(self, snapshot: Snapshot) -> bool:
        """Whether the collections hold only rows of this phase, so that its log names every video.

        Any other writer moves a collection's next key away from where this phase has left it.
        """
        left_at = snapshot.memos.get(self._keys_memo, {})
        return all(
            left_at.get(it.name) == snapshot.next_key(it)
            and snapshot.made_all_keys(it, since=0)
            for it in self.collections
            if snapshot.paths(it.name)
        )

    def _stale_paths_of_run(
        self, pending: PendingVideos, n_waves: int
    ) -> dict[str, list[str]]:
        """Like :meth:`_stale_paths`, but no file is opened for videos that cannot have rows yet."""
        if pending.n_tried < pending.count and self._wrote_all_rows(
            self.database.snapshot()
        ):
            return self._stale_paths(pending.tried_paths) if pending.n_tried else {}
        return self._stale_paths(pending.paths if n_waves > 1 else None)

    def _stale_paths(self, videos: DataFrame | None = None) -> dict[str, list[str]]:
        """Per collection, where rows to replace may lie: anywhere, or in the files with ``videos``.

        Searching once for all videos of a run spares its waves the files that hold none of them,
        which for new and unfinished videos are all files.
        """
        snapshot = self.database.snapshot()
        paths = {it.name: snapshot.paths(it.name) for it in self.collections}
        if videos is None or not any(paths.values()):
            return paths
        wanted = snapshot.lookup(videos)
        return {name: snapshot.files_matching(name, wanted) for name in paths}

    def write(
        self,
        transaction: Transaction,
        videos: DataFrame,
        run_id: str,
        stale: dict[str, list[str]] | None = None,
        retrying: bool = False,
        *,
        n_found: int | None = None,
        tasks: int | None = None,
    ) -> EncoderStats:
        """Add the features and records of ``videos`` to an open transaction.

        Encoded videos lose their rows in the ``stale`` paths of each collection, which are updated
        to where the other rows went. ``n_found`` goes to the run log. When ``retrying``, videos on
        which the encoder fails join the queue. If it fails whatever the picture, the write fails
        instead, so that no video uses up a try.
        """
        earlier = {it.name: set(transaction.paths(it.name)) for it in self.collections}
        attempt = {"run_id": F.lit(run_id), "phase": F.lit(self.phase)}
        is_sole_writer = self._wrote_all_rows(transaction)
        written = self._write_features(
            transaction, self.sample(videos, tasks), attempt, retrying
        )
        if is_sole_writer:
            left_at = {it.name: transaction.next_key(it) for it in self.collections}
            transaction.memos[self._keys_memo] = left_at

        seen = Observation()
        entries = ledger.build_audit_entries(
            ledger.summarize_outcomes(written), n_found, retrying
        )
        entries = entries.withColumns(attempt).observe(
            seen,
            F.expr("count_if(n_written > n_rows) AS n_leftovers"),
            F.expr("count_if(event_kind = 'start' AND n_rows > 0) AS n_served"),
            F.expr(
                f"count_if(event_kind = 'start' AND {ledger.ENCODER_FAILED}) AS n_failed"
            ),
        )
        booked = transaction.append_routed(AUDIT_TABLES, entries).where(
            F.col(ROUTE_COLUMN) == LEDGER.name
        )
        settled = booked.where(ledger.IS_TERMINAL).select("video_path")
        tally = EncoderStats(seen.get["n_served"], seen.get["n_failed"])

        self.queue.release(transaction, booked if retrying else settled)
        if retrying and tally.n_failed:
            self.queue.defer(transaction, videos, booked)
        for name, paths in earlier.items():
            if seen.get["n_leftovers"]:
                # Videos that failed half way have written some rows, which must not be committed.
                added = [path for path in transaction.paths(name) if path not in paths]
                failed = booked.where(f"NOT {ledger.IS_TERMINAL}").select("video_path")
                transaction.delete(name, failed, among=added)
            if stale:
                stale[name] = transaction.delete(name, settled, among=stale[name])
        return tally

    def sample(self, videos: DataFrame, tasks: int | None = None) -> DataFrame:
        """The frames that the encoder gets of ``videos``, and the notes on those videos."""
        return sample_videos(
            videos,
            self.decoder,
            self.sampling,
            frame_limit=self._frame_limit,
            tasks=tasks,
        )

    def _write_features(
        self,
        transaction: Transaction,
        frames: DataFrame,
        attempt: Mapping,
        guarded: bool,
    ) -> DataFrame:
        def write(isolated: bool) -> DataFrame:
            options = {
                "cell_budget": self.cell_budget,
                "profile": self.profile,
                "guarded": guarded,
            }
            encoded = encode_frames(
                frames,
                self.encoder,
                self.features,
                whole_videos=True,
                isolated=isolated,
                **options,
            )
            rows = self._route(encoded).withColumns(attempt)
            return transaction.append_routed(
                [*self.collections, REJECTED_ROWS], rows, [NOTES]
            )

        try:
            return write(isolated=False)
        except Exception as error:
            # Tasks isolate the encoder when they are run again, which local sessions never do.
            if not should_retry_with_isolation(error):
                raise
        log.warning(
            "the encoder broke down, so it gets this wave again in processes of its own"
        )
        return write(isolated=True)

    def _route(self, encoded: DataFrame) -> DataFrame:
        """Unnest features and send each row to its collection, or to the rejected rows.

        The repeats of a frame are checked together and written out only if they pass.
        """
        vector_columns = sorted({feature.vector_column for feature in self.targets})
        rows = explode_vectors(encoded).selectExpr(
            "*",
            *(f"vector AS {name}" for name in vector_columns),
            "feature_name || '_collection' AS collection",
            "frame_id AS first_frame",
            "n_repeats AS n_frames",
            "patch_id AS cell",
        )
        collection = F.col("collection")
        violations = (
            F.when(collection == target.name, _rejection_reason(feature, target))
            for feature, target in self.targets.items()
        )
        route = f"if(reason IS NULL, coalesce(collection, '{NOTES.name}'), '{REJECTED_ROWS.name}')"
        checked = rows.withColumn("reason", F.coalesce(*violations)).withColumns(
            {
                ROUTE_COLUMN: F.expr(route),
                "n_repeats": F.expr("if(reason IS NULL, n_repeats, 1)"),
            }
        )
        return explode_repeats(checked)
