"""Job configuration: the input directory, the models to run and where to write their features."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import yaml

from framevec.encoders import Encoder, EncoderCatalog
from framevec.errors import ConfigError
from framevec.features import get_feature
from framevec.plans.removals import RemovalPolicy
from framevec.plans.retries import RetryPolicy
from framevec.schema import Collection
from framevec.sinks.clients import VectorStore
from framevec.sources.decode import SamplingConfig
from framevec.sources.decoders import Decoder, create_decoder

DEFAULT_DB_NAME = "default"

_MODEL_KEYS = {"name", "features", "source", "cell_budget", "timeout_seconds"}
_DB_KEYS = {"type", "name", "batch_size", "delivery", "buckets", "collections"}


@dataclass(frozen=True)
class Phase:
    """One model applied to all videos. Its collections are also written to ``export``, if set."""

    model_name: str
    model_options: Mapping[str, Any]
    features: tuple[str, ...]
    db_name: str
    collections: tuple[Collection, ...]
    export: VectorStore | None
    cell_budget: int | None = None
    n_buckets: int | None = None
    timeout_seconds: float | None = None

    @property
    def model(self) -> dict[str, Any]:
        """The model name and options that determine its output vectors, excluding devices."""
        options = {
            key: value for key, value in self.model_options.items() if key != "devices"
        }
        return {"name": self.model_name, **options}

    def encoder(self, catalog: EncoderCatalog) -> Encoder:
        return catalog.get(self.model_name, **self.model_options).with_timeout(
            self.timeout_seconds
        )

    @classmethod
    def from_mapping(cls, phase: Mapping[str, Any], job: Mapping[str, Any]) -> Phase:
        model, db = phase["model"], phase["db"]
        collections = tuple(map(Collection.from_mapping, db.get("collections") or ()))
        for name in model["features"]:
            get_feature(name).find_collection(collections)
        export = None
        if db.get("type", "parquet") != "parquet":
            export = VectorStore(
                db["type"],
                {key: value for key, value in db.items() if key not in _DB_KEYS},
                batch_size=db.get("batch_size", VectorStore.batch_size),
                writers=job.get("writers", VectorStore.writers),
                delivery=db.get("delivery", VectorStore.delivery),
            )
        options = {key: value for key, value in model.items() if key not in _MODEL_KEYS}
        return cls(
            model_name=model["name"],
            model_options={"devices": tuple(job.get("gpus") or ()), **options},
            features=tuple(model["features"]),
            db_name=db.get("name") or DEFAULT_DB_NAME,
            collections=collections,
            export=export,
            cell_budget=model.get("cell_budget"),
            n_buckets=db.get("buckets"),
            timeout_seconds=model.get("timeout_seconds"),
        )


@dataclass(frozen=True)
class JobConfig:
    """A parsed job file. Rejects unknown features, sink types or dtypes and undeclared collections."""

    input_path: str
    skip_unreadable: bool
    decoder: Decoder
    sampling: SamplingConfig
    wave_bytes: int | None
    phases: tuple[Phase, ...]
    tasks_per_gpu: int | None = None
    retries: RetryPolicy = RetryPolicy()
    removals: RemovalPolicy = RemovalPolicy()

    @classmethod
    def from_mapping(cls, job: Mapping[str, Any]) -> JobConfig:
        try:
            source = job["video_input"]
            return cls(
                input_path=source["path"],
                skip_unreadable=source.get("skip_unreadable", False),
                decoder=create_decoder(
                    source.get("decoder", "auto"), **source.get("ffmpeg", {})
                ),
                sampling=SamplingConfig(**source.get("sampling", {})),
                wave_bytes=source.get("wave_bytes"),
                phases=tuple(Phase.from_mapping(phase, job) for phase in job["phases"]),
                tasks_per_gpu=job.get("threads_per_gpu"),
                retries=RetryPolicy(**job.get("retries", {})),
                removals=RemovalPolicy(**job.get("removals", {})),
            )
        except KeyError as error:
            raise ConfigError(f"the job file lacks the key {error}") from error
        except (AttributeError, TypeError) as error:
            raise ConfigError(f"the job file is malformed: {error}") from error

    @classmethod
    def from_text(cls, text: str) -> JobConfig:
        """Parse a job config from JSON or YAML."""
        try:
            job = json.loads(text)
        except ValueError:
            try:
                job = yaml.safe_load(text)
            except yaml.YAMLError as error:
                raise ConfigError(
                    f"the job file is neither JSON nor YAML: {error}"
                ) from error
        return cls.from_mapping(job)

    @property
    def collections(self) -> list[Collection]:
        """The collections of all phases, deduplicated by name."""
        by_name = {
            collection.name: collection
            for phase in reversed(self.phases)
            for collection in phase.collections
        }
        return list(by_name.values())


def database_path(warehouse: str, db_name: str) -> str:
    """Return a database's path in the warehouse, rejecting names that allow path traversal."""
    if "/" in db_name or db_name in ("", ".", ".."):
        raise ConfigError(f"{db_name!r} is not a database name")
    return f"{warehouse.rstrip('/')}/{db_name}"
