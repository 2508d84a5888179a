from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framevec.functions import json_values as J
from framevec.functions.geometry import target_size
from framevec.functions.timing import evenly_spaced_index, slot_end, trim_window
from framevec.functions.vectors import BFLOAT16, FLOAT16, quantize_vector
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plain import as_bfloat16, compute_target_size, subsample_evenly


def make_df(spark, rows, *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def test_trim_windows(spark):
    cases = {
        (0.0, None, None): (0, 10, 10),
        (0.0, 2.0, 5.0): (2, 3, 3),
        (0.0, 4.0, None): (4, 10, 6),
        (1.5, 0.0, None): (1.5, 8.5, 8.5),
        (1.5, None, 4.0): (1.5, 2.5, 2.5),
        (0.0, 6.0, 3.0): (6, -3, -3),
        (0.0, 12.0, None): (12, 10, -2),
    }
    window = trim_window(F.col("start"), F.lit(10.0), F.col("low"), F.col("high"))
    df = make_df(spark, cases, "start", "low", "high")
    assert collect_rows(df.select(window.start, window.duration, window.playable)) == [
        *cases.values()
    ]


def test_target_size_matches_python_reference(spark):
    cases = list(
        product(range(1, 50), [*range(1, 50), 1920], [None, 2, 7, 224], [None, 14])
    )
    columns = ["height", "width", "short_side", "multiple"]
    result_df = make_df(spark, cases, *columns).select(
        "*", *target_size(*map(F.col, columns))
    )
    assert_rows_equal(
        result_df, [(*case, *compute_target_size(*case)) for case in cases]
    )
    assert compute_target_size(10, 45, 7, None) == [7, 31]


def test_evenly_spaced_index_matches_python_reference(spark):
    cases = [
        (index, n_available, n_samples, position)
        for n_available, n_samples in product(range(1, 50), repeat=2)
        for index, position in enumerate(
            subsample_evenly(list(range(n_available)), n_samples)
        )
    ]
    columns = ["index", "available", "wanted"]
    assert_rows_equal(
        make_df(spark, cases, *columns).select(
            "*", evenly_spaced_index(*map(F.col, columns))
        ),
        cases,
    )


def test_slot_end_is_first_timestamp_of_next_slot(spark):
    cases = product(
        [*range(-300, 3000), 10**12], [0.1, 0.3, 1.0, 3.0, 23.976, 30000 / 1001, 49.0]
    )
    result_df = make_df(spark, cases, "slot", "fps").select(
        "*", slot_end(F.col("slot"), F.col("fps"))
    )
    for slot, fps, end in collect_rows(result_df):
        assert math.floor(end * fps) == slot + 1
        assert end == 0 or math.floor(math.nextafter(end, -math.inf) * fps) == slot


def test_half_precision_rounds_correctly_near_ties(spark):
    upper_bits = np.arange(0, 1 << 32, 1 << 12, dtype=np.int64)[::37]
    values = (upper_bits[:, None] + [-1, 0, 1]).astype(np.uint32).view(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"it": pa.array(list(values), pa.list_(pa.float32()))})
    )
    result_df = vectors_df.select(
        quantize_vector("it", FLOAT16), quantize_vector("it", BFLOAT16)
    )
    fp16, bf16 = np.array(collect_rows(result_df)).transpose(1, 0, 2)
    with np.errstate(over="ignore", invalid="ignore"):
        assert np.array_equal(fp16, values.astype(np.float16), equal_nan=True)
    assert np.array_equal(
        bf16.ravel(), as_bfloat16(values.ravel().tolist()), equal_nan=True
    )


# The malformed documents are synthetic test data.
@pytest.mark.parametrize(
    "text", ["1 2", '{"a":1}}', '1,"value":2', '1,"b":2}', "", "{'a':1}", None]
)
def test_parse_json_strict_returns_null_for_invalid_json(spark, text):
    parsed = J.parse_json_strict(F.lit(text).cast("string"))
    assert spark.range(1).select(parsed.isNull()).first()[0]
