"""basketry: retail recommendation and merchandising jobs on Spark.

From a web shop's orders, catalogue, customer records, in-store sales and web
sessions, basketry computes discount-aware best sellers per category and
customer segment, each shopper's most often bought products, click-based
suggestions weighted by purchase recency and implicit-feedback ALS
recommendations, and publishes them as tables with dated backups.

Layout:

* ``sources``   -- declared schemas, readers and publishing sinks
* ``functions`` -- column expressions (business rules, ranked-list helpers)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- named jobs that read a folder of tables and wire operators
* ``streaming`` -- Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
