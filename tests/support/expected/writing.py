from __future__ import annotations

import json
import math
from types import SimpleNamespace as Record

import numpy as np

from tests.support.plain import (
    PATCH_COLLECTION,
    POOLED_COLLECTION,
    as_bfloat16,
    as_float16,
    coalesce,
    is_valid_frame_key,
    is_valid_vector,
    is_valid_field_value,
)


class WriteJobsReference:
    """What the jobs on messages and records must return."""

    def messages(self, feature: str | None = None) -> list[Record]:
        found = self.distinct("feature_messages", "message_id")
        found = [it for it in found if feature in (None, it.feature_name)]
        return sorted(found, key=lambda it: (it.queued_at, it.message_id))

    @staticmethod
    def unpack(message: Record) -> tuple[str, list[tuple]]:
        """A message's status, and its (frame_id, ..., vector) rows if it is well-formed."""
        own = {"video_embedding": "embeddings", "token_embedding": "hidden_states"}
        value = message.feature_value or {}
        listed = value.get(own.get(message.feature_name, "frame_embeddings"))
        if not is_valid_frame_key(message.video_path):
            return "bad_path", []
        if listed is None:
            return "no_value", []
        if message.feature_name == "video_embedding":
            sides = value["grid_rows"], value["grid_cols"]
            if not 0 <= coalesce(value["frame_id"], -1) <= 32767:
                return "bad_frame", []
            sides_fit = all(1 <= (side or 0) <= 32767 for side in sides)
            if not sides_fit or len(listed) != math.prod(sides):
                return "bad_grid", []
            rows = [
                (value["frame_id"], *divmod(at, sides[1]), it)
                for at, it in enumerate(listed)
            ]
        elif len(listed) > 32768:
            return "bad_frame", []
        elif message.feature_name == "token_embedding":
            if None in listed or len({len(frame) for frame in listed}) > 1:
                return "bad_grid", []
            rows = [
                (at, *token)
                for at, frame in enumerate(listed)
                for token in enumerate(frame)
            ]
        else:
            rows = list(enumerate(listed))
        dim = 16 if message.feature_name == "token_embedding" else 32
        is_sound = all(is_valid_vector(row[-1], dim) for row in rows)
        return ("written", rows) if is_sound else ("bad_vector", [])

    def _message_rows(self, feature: str):
        for message in self.messages(feature):
            yield from (
                (message.message_id, message.video_path, *row)
                for row in self.unpack(message)[1]
            )

    def write_patch_messages(self):
        return self._message_rows("video_embedding")

    stream_write_patch_messages = write_patch_messages

    def write_pooled_messages(self):
        return self._message_rows("video_embedding_pooling")

    def explode_token_messages(self):
        return self._message_rows("token_embedding")

    def route_feature_messages(self):
        for message in self.messages():
            collection = f"{message.feature_name}_collection"
            is_declared = collection in (PATCH_COLLECTION, POOLED_COLLECTION)
            status, rows = self.unpack(message) if is_declared else ("undeclared", [])
            yield message.message_id, message.video_path, collection, status, len(rows)

    def cast_half_precision(self):
        for message in self.messages("token_embedding"):
            for frame_id, frame in enumerate(
                (message.feature_value or {}).get("hidden_states") or ()
            ):
                for patch_id, it in enumerate(frame or ()):
                    if it is not None:
                        narrowed = as_bfloat16(it), as_float16(it)
                        yield message.message_id, frame_id, patch_id, *narrowed

    def upsert_patch_messages(self):
        stored = self.current("stored_patches")
        latest = {}
        for message in self.messages("video_embedding"):
            if rows := self.unpack(message)[1]:
                latest[message.video_path, rows[0][0]] = rows
        yield from (
            (*at, it.vector, "kept")
            for at, it in stored.items()
            if at[:2] not in latest
        )
        for (path, _), rows in latest.items():
            for *at, vector in rows:
                yield path, *at, vector, (
                    "updated" if (path, *at) in stored else "inserted"
                )

    def stream_replace_pooled_videos(self):
        messages = self.messages("video_embedding_pooling")
        latest = {
            it.video_path: it for it in messages if self.unpack(it)[0] == "written"
        }
        stored = self.current("stored_frames")
        yield from (
            (*at, it.vector, None) for at, it in stored.items() if at[0] not in latest
        )
        for path, message in latest.items():
            yield from (
                (path, *row, message.message_id) for row in self.unpack(message)[1]
            )

    def create_collections(self):
        plain = {
            "BOOL": "boolean",
            "INT8": "tinyint",
            "INT16": "smallint",
            "INT32": "int",
        }
        plain |= {
            "INT64": "bigint",
            "FLOAT": "float",
            "DOUBLE": "double",
            "STRING": "string",
        }
        plain |= {
            "JSON": "variant",
            "GEOMETRY": "binary",
            "SPARSE_FLOAT_VECTOR": "map<bigint,float>",
        }

        def stored_type(field: dict) -> str | None:
            match field:
                case {"dtype": "VARCHAR", "max_length": int()}:
                    return "string"
                case {"dtype": "BINARY_VECTOR", "dim": int()}:
                    return "binary"
                case {
                    "dtype": "FLOAT_VECTOR" | "FLOAT16_VECTOR" | "BFLOAT16_VECTOR",
                    "dim": int(),
                }:
                    return "array<float>"
                case {"dtype": "ARRAY", "element_type": element}:
                    return f"array<{plain[element]}>"
            return plain.get(field["dtype"])

        for row in self.table("job_configs"):
            for number, phase in enumerate(json.loads(row.config_text)["phases"]):
                for collection in phase["db"]["collections"]:
                    types = [stored_type(field) for field in collection["fields"]]
                    for at, it in enumerate(collection["fields"]):
                        where = row.config_name, number, collection["name"], at
                        flags = (
                            it.get("is_primary", False),
                            it.get("auto_id", False),
                            all(types),
                        )
                        sizes = it.get("dim"), it.get("max_length")
                        yield *where, it["name"], it["dtype"], types[at], *sizes, *flags

    def conform_records(self):
        declared = self.config("imports")["phases"][0]["db"]["collections"]
        fields = {
            it["name"]: [f for f in it["fields"] if not f.get("auto_id")]
            for it in declared
        }
        taken = set()
        for record in sorted(
            self.table("insert_records"), key=lambda it: -it.record_id
        ):
            try:
                row = json.loads(record.record_json, parse_constant=int)
            except (TypeError, ValueError):
                row = None
            own = fields.get(record.collection_name)
            if own is None or not isinstance(row, dict):
                yield record.record_id, (
                    "bad_json" if own else "unknown_collection"
                ), None
            elif misfits := [
                it["name"]
                for it in own
                if not is_valid_field_value(row.get(it["name"]), it)
            ]:
                yield record.record_id, "bad_field", misfits[0]
            else:
                keys = {
                    (record.collection_name, row[it["name"]])
                    for it in own
                    if it.get("is_primary")
                }
                yield record.record_id, "superseded" if keys & taken else "ok", None
                taken |= keys

    def import_typed_records(self):
        good = {
            record_id
            for record_id, status, _ in self.conform_records()
            if status == "ok"
        }
        for record in self.table("insert_records"):
            if (
                record.record_id not in good
                or record.collection_name != "frame_note_collection"
            ):
                continue
            it = Record(**json.loads(record.record_json))
            sparse = sorted(
                (int(index), value) for index, value in it.sparse_vector.items()
            )
            yield (
                *(
                    it.note_id,
                    it.video_path,
                    it.frame_id,
                    it.reviewed,
                    it.rating,
                    it.plays,
                ),
                *(
                    np.float32(it.brightness).item(),
                    float(it.offset_seconds),
                    it.remark,
                    it.marks,
                ),
                *(
                    [it.extra],
                    bytes.fromhex(it.spot),
                    np.float32(it.embeddings).tolist(),
                ),
                bytes.fromhex(it.sign_bits),
                as_float16(np.float32(it.half_vector).tolist()),
                as_bfloat16(np.float32(it.brain_vector).tolist()),
                [index for index, _ in sparse],
                [np.float32(value).item() for _, value in sparse],
            )
