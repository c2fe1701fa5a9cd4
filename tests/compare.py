"""Comparing a Spark result with reference rows as multisets of normalised values (JSON text compared parsed)."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] in ("{", "["):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps rendered as UTC text by Spark itself (independent of the Python zone)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def plain_rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
