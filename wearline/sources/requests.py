"""Scoring requests as delivered: raw JSON bodies to typed rows.

A well-formed body is a JSON object with an integer ``engine_id`` and a
``features`` object mapping names to numbers; numbers may also arrive as
strings holding a decimal number, and the bare tokens ``NaN``, ``Infinity``
and ``-Infinity`` count as numbers. A repeated key takes its last value.
Anything else - invalid or truncated JSON, a missing field, a null or
non-numeric value under any key - makes the body malformed.

The body is decoded by a small helper (a UDF over Arrow batches) with Python's JSON
reader, whose handling of repeated keys and non-finite tokens is exactly the rule
above; Spark's ``from_json`` rejects repeated map keys and cannot tell a number
from a numeric string. Decoded bodies go back to Spark a few at a time, so a
task's memory does not follow the number of its requests.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number written as a string: optional sign, digits with an
# optional point (or a leading point), optional exponent.
_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

PARSED_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("engine_id", T.LongType()),
        T.StructField("features", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

ARROW_TYPE = pa.struct([("ok", pa.bool_()), ("engine_id", pa.int64()), ("features", pa.map_(pa.string(), pa.float64()))])
BODIES_AT_ONCE = 250


def _whole(digits: str) -> int | float:
    """A whole number of any length. Python refuses to read very long ones as an
    integer; as a float they are infinite, like 1e400."""
    return int(digits) if len(digits) < 1000 else float(digits)


def _number(v) -> float | None:
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        try:
            return float(v)
        except OverflowError:  # infinite, as 1e400 is
            return math.copysign(math.inf, v > 0 or -1)
    if isinstance(v, str) and _DECIMAL.match(v.strip()):
        return float(v)
    return None


def decode_body(body: str | None) -> tuple[bool, int | None, list | None, list | None]:
    """(ok, engine_id, names, values) of one request body.

    No body raises: one nested too deeply, or with a name that is not valid
    text, is malformed.
    """
    try:
        obj = json.loads(body, parse_int=_whole)
    except (TypeError, ValueError, RecursionError):
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None
    eid = obj.get("engine_id")
    feats = obj.get("features")
    if isinstance(eid, bool) or not isinstance(eid, int) or not isinstance(feats, dict):
        return False, None, None, None
    if not -(2**63) <= eid < 2**63:
        return False, None, None, None
    names, values = [], []
    for k, v in feats.items():
        x = v if type(v) is float else _number(v)
        if x is None or not k.isascii() and any("\ud800" <= c <= "\udfff" for c in k):
            return False, None, None, None
        names.append(k)
        values.append(x)
    return True, eid, names, values


def decode_bodies(bodies: pa.Array) -> pa.Array:
    """``decode_body`` of each body, as PARSED_TYPE. Names and numbers are Python
    objects, many times the size of a body, for BODIES_AT_ONCE bodies only.

    Features leave as a map. Built from two lists in Spark, it would be built anew
    for every name that is looked up in it."""
    done = [pa.array([], ARROW_TYPE)]
    for first in range(0, len(bodies), BODIES_AT_ONCE):
        ok, engines, names, values = zip(*map(decode_body, bodies.slice(first, BODIES_AT_ONCE).to_pylist()))
        ends = pa.array(accumulate((len(n or ()) for n in names), initial=0), pa.int32())
        keys, items = (pa.array(chain.from_iterable(part or () for part in parts), t) for parts, t in ((names, pa.string()), (values, pa.float64())))
        columns = [pa.array(ok, pa.bool_()), pa.array(engines, pa.int64()), pa.MapArray.from_arrays(ends, keys, items)]
        done.append(pa.StructArray.from_arrays(columns, fields=list(ARROW_TYPE)))
    return pa.concat_arrays(done)


def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``decode_bodies`` of all bodies, BODIES_AT_ONCE at a time."""
    for bodies in batches:
        for first in range(0, len(bodies), BODIES_AT_ONCE):
            yield decode_bodies(bodies.slice(first, BODIES_AT_ONCE))
        # Arrow would keep the memory of earlier batches beside that of the next.
        pa.default_memory_pool().release_unused()


# Spark would decode every body again for a filter on the status, unless told
# that the results might differ.
_decode = F.arrow_udf(decode_batches, PARSED_TYPE).asNondeterministic()


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``status`` ('ok' or 'malformed'), ``engine_id`` and
    ``features`` (name to double) for every delivered request."""
    decoded = requests.select("request_id", _decode(F.col("body")).alias("_p"))
    ok = F.coalesce(F.col("_p.ok"), F.lit(False))
    return decoded.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        F.when(ok, F.col("_p.engine_id")).alias("engine_id"),
        F.when(ok, F.col("_p.features")).alias("features"),
    )
