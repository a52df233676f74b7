"""Strict JSON document gate.

Spark's own JSON readers are lenient in ways that matter for landing: they
accept text after the first value.  The gate therefore checks each document
with the standard-library parser inside an Arrow-batched pandas UDF, which
rejects trailing text and non-standard constants (NaN, Infinity).  It returns
only small flags; the records themselves are parsed by Spark's ``from_json``.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType)

# Ship this module's code with its UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GATE_TYPE = StructType([
    StructField("is_valid", BooleanType(), False),
    StructField("is_object", BooleanType(), False),
    StructField("has_data", BooleanType(), False),
    StructField("record_count", IntegerType(), True),
])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _any_integer(digits: str) -> int:
    """Stands for an integer of any length, which Python would refuse to convert."""
    return 0


def inspect_document(text: str | None) -> tuple[bool, bool, bool, int | None]:
    """(is_valid, top level is an object, has a data array, number of records)."""
    if text is None:
        return False, False, False, None
    try:
        doc = json.loads(text, parse_constant=_reject_constant, parse_int=_any_integer)
    except (ValueError, RecursionError):
        return False, False, False, None
    is_object = isinstance(doc, dict)
    data = doc.get("data") if is_object else None
    if isinstance(data, list):
        return True, True, True, len(data)
    return True, is_object, False, None


@F.pandas_udf(GATE_TYPE)
def _gate(bodies: pd.Series) -> pd.DataFrame:
    rows = [inspect_document(b) for b in bodies]
    out = pd.DataFrame(rows, columns=["is_valid", "is_object", "has_data", "record_count"])
    out["record_count"] = out["record_count"].astype("Int32")
    return out


def json_gate(body: str | Column) -> Column:
    """Struct of is_valid, is_object, has_data and record_count for a document body."""
    return _gate(F.col(body) if isinstance(body, str) else body)


FIELD_TYPES = ArrayType(StructType([
    StructField("field", StringType(), False),
    StructField("json_type", StringType(), False),
    StructField("records", LongType(), False),
]))


def json_type_name(value) -> str:
    """JSON type of a parsed value; numbers split by how they were written."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "float"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def field_type_counts(text: str | None) -> list[tuple[str, str, int]]:
    """(field, json_type, records) over the object records of a document's data array."""
    if text is None:
        return []
    try:
        doc = json.loads(text, parse_constant=_reject_constant, parse_int=_any_integer)
    except (ValueError, RecursionError):
        return []
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list):
        return []
    counts: dict[tuple[str, str], int] = {}
    for record in data:
        if isinstance(record, dict):
            for key, value in record.items():
                k = (key, json_type_name(value))
                counts[k] = counts.get(k, 0) + 1
    return [(f, t, n) for (f, t), n in counts.items()]


@F.pandas_udf(FIELD_TYPES)
def _field_types(bodies: pd.Series) -> pd.Series:
    return pd.Series([[{"field": f, "json_type": t, "records": n}
                       for f, t, n in field_type_counts(b)] for b in bodies])


def record_field_types(body: str | Column) -> Column:
    """Array of (field, json_type, records) for a population document body."""
    return _field_types(F.col(body) if isinstance(body, str) else body)
