"""Access to a data directory's tables, encoders and configs for the predefined jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.encoders import Encoder, EncoderCatalog
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED, TOKENS, Feature
from framevec.operators.pooling import infer_vector_dim
from framevec.operators.versions import get_current_rows
from framevec.plans.config import JobConfig
from framevec.plans.ledger import RUN_EVENTS
from framevec.schema import Collection
from framevec.session import new_scratch_path
from framevec.sinks.database import Database
from framevec.sources import tables

GRID_MODEL = "grid32"
FULL_WIDTH_MODEL = "grid1152"
TOKEN_MODEL = "token16"

# The table backing each existing collection, and the run log phase that wrote it.
STORED_TABLES = {POOLED: "stored_frames", PATCHES: "stored_patches"}
PHASES = {POOLED: 0, PATCHES: 1}

# Declared vector dimension of each feature in the encoder message queue.
QUEUE_DIMS = {PATCHES: 32, POOLED: 32, TOKENS: 16}


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return tables.stream_table(self.spark, self.data_dir, name)

    def videos(self) -> DataFrame:
        return tables.read_videos(self.spark, self.data_dir)

    def encoders(self) -> EncoderCatalog:
        return EncoderCatalog(self.table("encoders"))

    def encoder(self, name: str = GRID_MODEL) -> Encoder:
        return self.encoders().get(name)

    def config(self, name: str) -> JobConfig:
        config_row = (
            self.table("job_configs").where(F.col("config_name") == name).first()
        )
        if config_row is None:
            raise ConfigError(f"there is no job file named {name!r}")
        return JobConfig.from_text(config_row.config_text)

    def stored(self, feature: Feature) -> DataFrame:
        """Return all rows of an existing collection, including those superseded by reruns."""
        return self.table(STORED_TABLES[feature])

    def current(self, feature: Feature) -> DataFrame:
        """Return the key columns and vector of each current row in an existing collection."""
        return get_current_rows(self.stored(feature), feature.place).drop("id")

    def dim(self, feature: Feature) -> int:
        """Return the vector dimension of an existing collection."""
        return (
            infer_vector_dim(self.stored(feature), feature.vector_column)
            or QUEUE_DIMS[feature]
        )

    def new_database(self, purpose: str) -> Database:
        return Database(self.spark, new_scratch_path(self.spark, purpose))

    def writable_copy(self, *features: Feature, with_log: bool = False) -> Database:
        """Create a database seeded with the collections for ``features`` and optionally the run log."""
        database = self.new_database("copy")
        with database.transaction() as transaction:
            for feature in features:
                path = tables.table_path(self.data_dir, STORED_TABLES[feature])
                transaction.attach(feature.collection(self.dim(feature)), path)
            if with_log:
                transaction.attach(
                    RUN_EVENTS, tables.table_path(self.data_dir, RUN_EVENTS.name)
                )
        return database


def get_declared_collection(database: Database, feature: Feature) -> Collection:
    return database.snapshot().collection(feature.collection_name)
