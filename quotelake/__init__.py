"""quotelake: market-quote analytics on Spark.

Raw vendor quote responses are decoded into typed quotes (bronze), cleaned
and enriched with rolling indicators (silver), and summarised per ticker into
movers, volatility leaders and price alerts (gold). Every transformation is a
DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst plans it and it runs on a cluster as it does in a test.

Layout:

* ``schemas``     declared table schemas and column orders
* ``functions``   column expressions: number parsing, display text, UTC time,
                  classification rules
* ``operators``   DataFrame transformations: decoding, cleaning, rolling
                  indicators, snapshots, gold marts, board, profiles
* ``sources``     reading the input tables and the stored layer tables,
                  appending and overwriting them
* ``plans``       runnable jobs and queries over a folder of input tables
* ``streaming``   Structured Streaming ingestion and refresh
"""

__version__ = "0.1.0"
