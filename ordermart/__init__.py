"""ordermart: a Spark-native analytics warehouse for online marketplace orders.

Raw order, item, payment, review, customer, seller, product and category tables are
staged, enriched and rolled up into dashboard marts, reports, data-quality verdicts and
analytics, all as lazy DataFrame functions that Catalyst optimises as one plan.

Sub-packages:

- ``functions``  reusable ``Column`` expressions (exact money, rounding, dates, text)
- ``sources``    readers and writers: raw tables, CSV drops, archives, catalog tables
- ``operators``  DataFrame -> DataFrame transformations (staging, enrichment, marts ...)
- ``plans``      whole jobs that read a raw folder and compose operators
- ``streaming``  Structured Streaming jobs over the raw feeds
"""

__version__ = "0.1.0"
