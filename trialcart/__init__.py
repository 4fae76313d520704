"""Spark jobs for a try-at-home retail marketplace.

Shops list variants in sizes; shoppers order items to try at home; couriers
deliver, wait and take back returns; kept items are billed.  Every job here
is a function from DataFrames to DataFrames, so one run answers a whole table
of requests at once instead of one request per call.

Subpackages:

* ``sources``   -- typed scans of the stored tables and the raw request log,
                   request validation and typed per-route feeds, sinks.
* ``functions`` -- column expressions: geodesy, trigram similarity, money
                   parsing, calendar periods, HMAC signing, document decoding.
* ``operators`` -- the jobs themselves: shop discovery, catalog, ordering,
                   settlement, order documents, earnings, master-data merges.
* ``plans``     -- end-to-end jobs of the form ``job(spark, root)`` that load
                   the tables under ``root`` and run one operator chain.
* ``streaming`` -- the same logic as Structured Streaming queries with
                   checkpointed, exactly-once outboxes.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
