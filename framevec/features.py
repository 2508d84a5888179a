"""Feature types produced by the encoders, and the collections that store them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from framevec.errors import ConfigError
from framevec.schema import Collection, Field

MAX_PATH_BYTES = 512
PRODUCTION_DIM = 1152


@dataclass(frozen=True)
class Feature:
    """A feature type. ``cell_fields`` identify a vector within a frame, if it has several."""

    name: str
    vector_column: str
    cell_fields: tuple[Field, ...] = ()

    @property
    def collection_name(self) -> str:
        return f"{self.name}_collection"

    @property
    def place(self) -> list[str]:
        """The natural key columns. Reruns can leave duplicate rows for a key."""
        return ["video_path", "frame_id", *(field.name for field in self.cell_fields)]

    def collection(
        self, dim: int, *extra_fields: Field, dtype: str = "FLOAT_VECTOR"
    ) -> Collection:
        """Build this feature's default collection schema for vectors of dimension ``dim``."""
        return Collection(
            self.collection_name,
            [
                Field("id", "INT64", is_primary=True, auto_id=True),
                *extra_fields,
                Field("video_path", "VARCHAR", max_length=MAX_PATH_BYTES),
                Field("frame_id", "INT16"),
                *self.cell_fields,
                Field(self.vector_column, dtype, dim=dim),
            ],
        )

    def find_collection(self, collections: Iterable[Collection]) -> Collection:
        """Return this feature's collection, or raise ``ConfigError`` if it is not declared."""
        for collection in collections:
            if collection.name == self.collection_name:
                return collection
        raise ConfigError(
            f"feature {self.name!r} needs {self.collection_name!r} to be declared"
        )

    def dim_in(self, collection: Collection) -> int:
        return collection.fields[self.vector_column].dim


PATCHES = Feature(
    "video_embedding",
    "embeddings",
    (Field("row_idx", "INT16"), Field("col_idx", "INT16")),
)
POOLED = Feature("video_embedding_pooling", "frame_embeddings")
TOKENS = Feature("token_embedding", "embeddings", (Field("patch_id", "INT32"),))
POOLER = Feature("pooler_output", "hidden_state")

FEATURES = {feature.name: feature for feature in (PATCHES, POOLED, TOKENS, POOLER)}


def get_feature(name: str) -> Feature:
    if name not in FEATURES:
        raise ConfigError(f"unknown feature {name!r}; choose from {sorted(FEATURES)}")
    return FEATURES[name]
