"""Create the collections that a table of job files declares, and report the faulty ones."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.plans.config import DEFAULT_DB_NAME, database_path
from framevec.schema import SIZED_BY_DIM, STORED_TYPES, Collection
from framevec.session import cut_lineage
from framevec.sinks.database import Database

_JOB_FILE = """
    phases ARRAY<STRUCT<db: STRUCT<name: STRING, collections: ARRAY<STRUCT<
        name: STRING,
        fields: ARRAY<STRUCT<
            name: STRING, dtype: STRING, dim: INT, max_length: INT, element_type: STRING,
            is_primary: BOOLEAN, auto_id: BOOLEAN>>>>>>>"""


def _stored_type(field: Column) -> Column:
    """:attr:`Field.stored_type` as an expression."""
    types = F.map_from_arrays(
        F.lit(list(STORED_TYPES)), F.lit(list(STORED_TYPES.values()))
    )
    dtype = field["dtype"]
    element = types[field["element_type"]]
    return (
        F.when(dtype == "ARRAY", F.concat(F.lit("array<"), element, F.lit(">")))
        .when(dtype.isin(*SIZED_BY_DIM) & field["dim"].isNull(), None)
        .when((dtype == "VARCHAR") & field["max_length"].isNull(), None)
        .otherwise(types[dtype])
    )


def declared_collections(configs: DataFrame) -> DataFrame:
    """One row per job file, phase and collection, with its ``fields`` and ``stored_types``."""
    databases = F.from_json("config_text", _JOB_FILE)["phases"]["db"]
    declared = (
        configs.select("config_name", F.posexplode(databases).alias("phase", "db"))
        .select(
            "config_name",
            "phase",
            F.coalesce("db.name", F.lit(DEFAULT_DB_NAME)).alias("db_name"),
            F.inline("db.collections"),
        )
        .where("size(fields) > 0")
    )
    typed = declared.withColumn("stored_types", F.transform("fields", _stored_type))
    return typed.withColumn("is_sound", F.forall("stored_types", F.isnotnull))


def create_declared(configs: DataFrame, warehouse: str) -> DataFrame:
    """Create each sound collection, empty, in its database; return one report row per field.

    An existing collection is left alone, and refused if it differs from its declaration.
    """
    declared = cut_lineage(declared_collections(configs))
    sound = declared.where("is_sound").select(
        "db_name", F.to_json(F.struct("name", "fields"))
    )
    for db_name, text in sound.toLocalIterator():
        database = Database(configs.sparkSession, database_path(warehouse, db_name))
        database.create(Collection.from_mapping(json.loads(text)))
    return declared.select(
        "*", F.posexplode("fields").alias("position", "field")
    ).selectExpr(
        "config_name",
        "phase",
        "name AS collection",
        "position",
        "field.name AS field_name",
        "field.dtype",
        "stored_types[position] AS stored_type",
        "field.dim",
        "field.max_length",
        "field.is_primary IS TRUE AS is_primary",
        "field.auto_id IS TRUE AS auto_id",
        "is_sound AS created",
    )
