"""Snapshot upload ingest: parse upload lines, append accepted rows, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glowcart.plans.common import store_for
from glowcart.sources.uploads import parse_upload_lines


def ingest_rfm_upload(spark: SparkSession, root: str, store_root: str | None = None,
                      batch: str | None = None) -> DataFrame:
    """Load every upload line by position; append accepted rows to the snapshot table and quarantine the rest.

    Files loaded again append again, unless the load names a ``batch`` that the store already has.
    Returns the rows that this load appended.
    """
    store = store_for(spark, root, store_root, "uploads")
    accepted, rejected = parse_upload_lines(store.snapshot().rfm_uploads)
    version = store.publish({}, {"rfm_snapshots": accepted, "upload_rejects": rejected}, batch)
    return store.read("rfm_snapshots", version=version)


def _field_sql(name: str, kind: str) -> str:
    t = f"trim({name})"
    if kind == "date":
        return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END AS {name}")
    if kind in ("int", "bigint"):
        sql_type = "INTEGER" if kind == "int" else "BIGINT"
        return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {sql_type}) END AS {name}"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END AS {name}")


def _ingest_sql() -> str:
    from glowcart.sources.uploads import FIELD_TYPES

    fields = ",\n       ".join(_field_sql(f, k) for f, k in FIELD_TYPES.items())
    present = " AND ".join(f"{f} IS NOT NULL" for f in FIELD_TYPES)
    names = ", ".join(FIELD_TYPES)
    return (f"WITH b AS (SELECT upload_name, line_no,\n       {fields}\n  FROM rfm_uploads WHERE line_no <> 1)\n"
            f"SELECT {names}, CAST(NULL AS INTEGER) AS rfm_rank FROM b WHERE {present}\n")


INGEST_RFM_UPLOAD_SQL = _ingest_sql()
