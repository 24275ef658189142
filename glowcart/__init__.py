"""glowcart: retail analytics for a cosmetics web shop, written as Spark jobs.

The shop's operational tables (orders, order lines, products, ratings, carts,
prize-wheel spins, RFM snapshots) are turned into sales dashboards, item-based
product recommendations, RFM rank classification, per-seller sales forecasts and
bulk bookkeeping changes.  Every operator answers for all customers or all
sellers at once: a per-request ``WHERE customer_id = ?`` becomes a grouping or
partition key, and a one-row form post becomes a table of changes.

Layout:

* ``sources``   - table schemas, loaders, upload parsing, versioned table sinks
* ``functions`` - column expressions (labels, vouchers, prize zones, chart series)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs that read the shop tables from a folder and run operators
* ``streaming`` - Structured Streaming forms of the ledger, sales and upload jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
