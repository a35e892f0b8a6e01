from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wearline.config import MEASURE_COLS
from wearline.sources.tables import READING_COLS

READING_DDL = ", ".join(
    ["engine_id bigint", "cycle bigint"] + [f"{c} double" for c in MEASURE_COLS] + ["received_at timestamp"]
)
T0 = datetime(2026, 1, 1)


def readings(spark: SparkSession, rows: list[tuple], sensors: dict | None = None) -> DataFrame:
    """Readings from ``(engine_id, cycle, s_1)`` tuples (or with a fourth
    element, the arrival offset in seconds); other columns get constants."""
    out = []
    for i, r in enumerate(rows):
        eid, cyc, s1 = r[0], r[1], r[2]
        offset = r[3] if len(r) > 3 else i
        vals = {c: 1.0 for c in MEASURE_COLS}
        vals["s_1"] = s1
        if sensors:
            vals.update({k: v(i) if callable(v) else v for k, v in sensors.items()})
        out.append((eid, cyc, *[vals[c] for c in MEASURE_COLS], T0 + timedelta(seconds=offset)))
    return spark.createDataFrame(out, READING_DDL).select(*READING_COLS)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))
