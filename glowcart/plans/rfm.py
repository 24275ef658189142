"""RFM snapshot reporting jobs (history, drift, newest snapshot), with SQL checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from glowcart.operators import rfm
from glowcart.plans.common import CLOSING_DAY, store_for, tables

RANK_HISTORY_SQL = """
SELECT customer_id, record_date, max(rfm_rank) AS rfm_rank,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY record_date) AS INTEGER) AS position
FROM rfm_snapshots GROUP BY customer_id, record_date
"""


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the RFM rank at each snapshot date, oldest first."""
    return rfm.rank_history(tables(spark, root).rfm_snapshots)


RANK_CHANGE_SQL = """
WITH r AS (SELECT customer_id, record_date, max(rfm_rank) AS rfm_rank
           FROM rfm_snapshots GROUP BY customer_id, record_date),
x AS (SELECT *, lead(rfm_rank) OVER w AS previous_rank, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY record_date DESC))
SELECT customer_id, record_date AS latest_date, rfm_rank AS current_rank, previous_rank,
       CAST(previous_rank - rfm_rank AS INTEGER) AS rank_diff,
       CASE abs(previous_rank - rfm_rank) WHEN 0 THEN 'No Change' WHEN 1 THEN 'Little Change'
            WHEN 2 THEN 'Medium Change' WHEN 3 THEN 'Large Change' WHEN 4 THEN 'Very Large Change' END
           AS change_label
FROM x WHERE rn = 1
"""


def rank_change(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Per customer, the newest RFM rank, the one before, their difference and a label."""
    return rfm.rank_change(tables(spark, root).rfm_snapshots, compat=compat)


LATEST_SNAPSHOT_SQL = """
SELECT customer_id, record_date, recency, frequency, monetary, r_rank_norm, f_rank_norm, m_rank_norm,
       rfm_score, rfm_rank, n_snapshots
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY record_date DESC, recency DESC NULLS LAST,
            frequency DESC NULLS LAST, monetary DESC NULLS LAST, r_rank_norm DESC NULLS LAST,
            f_rank_norm DESC NULLS LAST, m_rank_norm DESC NULLS LAST, rfm_score DESC NULLS LAST,
            rfm_rank DESC NULLS LAST) AS rn,
         CAST(count(DISTINCT record_date) OVER (PARTITION BY customer_id) AS BIGINT) AS n_snapshots
  FROM rfm_snapshots)
WHERE rn = 1
"""


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest behavioural snapshot per customer."""
    return rfm.latest_snapshot(tables(spark, root).rfm_snapshots)


BUILD_RFM_SNAPSHOT_SQL = """
WITH c AS (SELECT customer_id, CAST(DATE '2024-12-31' - max(orders_date) AS INTEGER) AS recency,
                  CAST(count(*) AS INTEGER) AS frequency, sum(orders_amount) AS monetary
           FROM shop_orders WHERE orders_date <= DATE '2024-12-31' GROUP BY customer_id),
n AS (SELECT *, 100 * cume_dist() OVER (ORDER BY recency DESC) AS r, 100 * cume_dist() OVER (ORDER BY frequency) AS f,
             100 * cume_dist() OVER (ORDER BY monetary) AS m FROM c)
SELECT customer_id, DATE '2024-12-31' AS record_date, recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
       r AS r_rank_norm, f AS f_rank_norm, m AS m_rank_norm, (r + f + m) / 60 AS rfm_score,
       CAST(NULL AS INTEGER) AS rfm_rank
FROM n
"""


def build_rfm_snapshot(spark: SparkSession, root: str, as_of: dt.date = CLOSING_DAY, store_root: str | None = None,
                       batch: str | None = None) -> DataFrame:
    """Snapshot every customer's orders up to ``as_of`` and append the rows to the snapshot table.

    They join the rows of uploaded files, ready for the rank classifier.  Returns the appended rows.
    """
    store = store_for(spark, root, store_root, "snapshot")
    snapshot = rfm.build_snapshot(store.snapshot().shop_orders, as_of)
    return store.read("rfm_snapshots", version=store.publish({}, {"rfm_snapshots": snapshot}, batch))
