"""External vector store configuration and the client interface that jobs rely on."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple, Protocol

import pyarrow as pa

from framevec.batches import Batches
from framevec.errors import ConfigError, SchemaMismatchError
from framevec.schema import Collection
from framevec.sinks.folder_store import FolderClient
from framevec.sinks.milvus import MilvusClient

MIRROR = "mirror"
AT_LEAST_ONCE = "at_least_once"


class VectorClient(Protocol):
    """A vector store client, opened and closed once per task. JSON is serialized as text."""

    def ensure_collection(
        self, collection: Collection, makes_keys: bool = False
    ) -> bool:
        """Create the collection if it does not exist, and return whether it auto-generates keys."""

    def collection_id(self, collection: Collection) -> str:
        """Return the ID assigned to the collection at creation. Raise if it does not exist."""

    def upsert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        """Upsert rows by primary key, so that retries are idempotent."""

    def insert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        """Insert rows without a primary key into a collection that auto-generates keys."""

    def delete(self, collection: Collection, batch_id: str, keys: pa.Table) -> None:
        """Delete the rows with the given primary keys, ignoring missing keys."""

    def is_unused(self, collection: Collection) -> bool:
        """Return True only if the collection is known to be empty without scanning it."""

    def preview(self, collection: Collection, limit: int) -> list[dict]:
        """Return ``limit`` arbitrary rows, or all rows if there are fewer."""

    def parts(self, collection: Collection) -> Iterator[str]:
        """Yield IDs of bounded-size splits covering the collection. Raise if it does not exist."""

    def read(
        self, collection: Collection, part: str, columns: pa.Schema, page_size: int
    ) -> Batches:
        """Read all rows of a split in batches of at most ``page_size`` rows.

        A store that returns its change log adds ``_arrival`` and ``_is_deleted`` to ``columns``.
        In that case, the latest record for each key takes precedence.
        """

    def close(self) -> None: ...


ClientFactory = Callable[[Mapping[str, Any]], VectorClient]

_CLIENT_FACTORIES: dict[str, ClientFactory] = {
    "folder": FolderClient,
    "milvus": MilvusClient,
}


def register_client(sink_type: str, factory: ClientFactory) -> None:
    """Register a sink type. The factory is called on the executors with the sink's options."""
    _CLIENT_FACTORIES[sink_type] = factory


def fingerprint(value: Any) -> str:
    return hashlib.blake2b(repr(value).encode(), digest_size=16).hexdigest()


def _collection_fingerprint(client: VectorClient, collection: Collection) -> str:
    return fingerprint((collection.name, client.collection_id(collection)))


class CollectionState(NamedTuple):
    """A collection's :meth:`~VectorStore.identity`, and whether it is known to be empty."""

    identity: str
    is_unused: bool


@dataclass(frozen=True)
class VectorStore:
    """A store's batching, concurrency and retry config. ``options`` go to the ``sink_type`` client.

    With ``mirror`` delivery, rows keep their keys, so retries are idempotent and deletes are
    propagated. ``at_least_once`` is for collections that auto-generate keys. In that mode, a
    failure can duplicate rows but never loses any, and nothing is ever deleted.
    """

    sink_type: str
    options: Mapping[str, Any] = field(default_factory=dict)
    batch_size: int = 1000
    writers: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    delivery: str = MIRROR

    def __post_init__(self):
        if self.sink_type not in _CLIENT_FACTORIES:
            known_types = sorted(_CLIENT_FACTORIES)
            raise ConfigError(
                f"unknown sink type {self.sink_type!r}; external ones are {known_types}"
            )
        if self.delivery not in (MIRROR, AT_LEAST_ONCE):
            raise ConfigError(
                f"the delivery is {MIRROR} or {AT_LEAST_ONCE}, not {self.delivery!r}"
            )
        if min(self.batch_size, self.writers, self.attempts) < 1:
            raise ConfigError("batch_size, writers and attempts must be positive")

    @property
    def makes_keys(self) -> bool:
        return self.delivery == AT_LEAST_ONCE

    @property
    def connect(self) -> Callable[[], VectorClient]:
        """A serializable function that opens a client, for use on the executors."""
        return partial(_CLIENT_FACTORIES[self.sink_type], dict(self.options))

    def identity(self, collection: Collection) -> str:
        """Return a collection fingerprint that survives URI or password changes, but not a drop."""
        with closing(self.connect()) as client:
            return _collection_fingerprint(client, collection)

    def ensure(self, *collections: Collection) -> list[CollectionState]:
        """Create any missing collections and return the state of each requested collection."""
        with closing(self.connect()) as client:
            for collection in collections:
                if not collection.primary_key:
                    raise ConfigError(
                        f"{collection.name!r} needs a primary key to be exported"
                    )
                if (
                    client.ensure_collection(collection, self.makes_keys)
                    != self.makes_keys
                ):
                    required_delivery = MIRROR if self.makes_keys else AT_LEAST_ONCE
                    raise SchemaMismatchError(
                        f"{collection.name!r} needs the delivery {required_delivery}"
                    )
            return [
                CollectionState(_collection_fingerprint(client, c), client.is_unused(c))
                for c in collections
            ]

    def preview(self, collection: Collection, limit: int) -> list[dict]:
        """Return up to ``limit`` rows from the collection."""
        with closing(self.connect()) as client:
            return client.preview(collection, limit)
