"""Small hand-built session tables written as Parquet for the jobs to read.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from propensa import config
from propensa.sources import tables

EVENTS = {
    "C": (config.CONVERSION_CATEGORY, "Success"),
    "c": (config.CONVERSION_CATEGORY, "Error"),
    "T": (config.TRANSFER_CATEGORY, "Success"),
    "V": None,
}


def hit(spec: str, number: int):
    """``kind/section`` with kind C, c, T or V and '-' for no section."""
    kind, section = spec.split("/")
    info = EVENTS[kind]
    dims = [] if section == "-" else [(config.HIT_DIM_SECTION, section)]
    return (number, None if info is None else {"eventCategory": info[0], "eventAction": info[1]}, dims)


def session(
    sid: int,
    day: str,
    user=None,
    user_type=None,
    investor=None,
    portfolio=None,
    hits=(),
    exported_at: dt.datetime | None = None,
    extra_dims=(),
):
    dims = []
    for index, value in (
        (config.DIM_USER_ID, user),
        (config.DIM_USER_TYPE, user_type),
        (config.DIM_INVESTOR, investor),
        (config.DIM_PORTFOLIO, portfolio),
    ):
        if value is not None:
            dims.append((index, value))
    dims.extend(extra_dims)
    shard = day.replace("-", "")
    exported = exported_at or dt.datetime.fromisoformat(day) + dt.timedelta(hours=30)
    hit_rows = None if hits is None else [hit(h, i + 1) for i, h in enumerate(hits)]
    return (sid, shard, dims, hit_rows, exported)


def write_table(spark: SparkSession, folder: str, name: str, rows, schema) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_sessions(spark: SparkSession, folder: str, rows) -> str:
    return write_table(spark, folder, "ga_sessions", rows, tables.SESSIONS)


# The hand-worked sessions: '-' is absent, a leading or doubled space is kept.
HAND_WORKED = [
    session(1, "2024-01-08", "u1", "MASIVO", "no", None, ["C/home"]),
    session(2, "2024-01-09", "u1", "MASIVO", "no", "sin tenencia", ["T/home", "C/inversiones"]),
    session(3, "2024-03-09", "u1", "EMINENT", "si", " acciones-ars fima-usd", ["T/home", "c/-"]),
    session(4, "2024-03-10", "u1", "EMINENT", "si", "bonos-ars", ["C/home"]),
    session(5, "2024-02-01", "u2", "MASIVO", "si", "bonos-usd", ["V/home"]),
    session(6, "2024-02-02", "u2", None, None, None, ["V/-"]),
    session(7, "2024-03-16", "u2", "MASIVO", "no", "sin tenencia", ["c/home"]),
    session(8, "2024-03-17", "u2", "MASIVO", "no", " sin tenencia", ["C/home"]),
    session(9, "2024-01-18", "u3", "MASIVO", "no", "", ["T/cuentas"]),
    session(10, "2024-03-01", "u3", "EMINENT", "si", "fima-ars", []),
    session(11, "2024-03-12", "u4", "OTRO", "no", "  cedears-ars", ["C/home"]),
    session(12, "2024-02-15", None, "MASIVO", "si", "fima-ars", ["C/home"]),
    session(13, "2024-02-20", "u5", "MASIVO", "si", "fima-ars", ["V/home"]),
    session(14, "2024-02-20", "u5", "EMINENT", "no", "bonos-ars", ["V/cuentas"]),
    session(15, "2024-03-18", "u5", "EMINENT", "si", None, ["C/home"]),
    session(16, "2024-01-17", "u6", "MASIVO", "no", None, ["T/home"]),
]
