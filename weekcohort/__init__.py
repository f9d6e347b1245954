"""Weekly customer-lifecycle analytics on Spark.

Orders roll up into a week-partitioned, currency-normalised table; customers
of each brand, cuisine tag or the whole platform are labelled first-time,
active, resurrected, not seen recently, yet to reorder or churned; and
customers, orders, sales and promotion spend are reported per label.

Subpackages:

* ``functions``: calendar and cuisine-tag column helpers.
* ``sources``: input schemas, checked reads, ingest rules and weekly storage.
* ``operators``: rollup, lifecycle stages, label matrix, outlet history, data quality and KPIs.
* ``plans``: the weekly reports, backfills and runnable jobs.
* ``streaming``: continuous rollup, customer counts, first-order feed and outlet upserts.
"""
