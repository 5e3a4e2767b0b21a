"""shiprisk: shipment and supplier risk analytics on Spark.

The package turns raw shipment records and supplier performance reports into
operational reports, dashboard answers, model features and a boosted-tree
disruption classifier. Every step is a Spark DataFrame plan, so the same code
runs on a laptop and on a cluster.

Layout:

* ``sources``    reading the raw tables and parsing CSV feed text
* ``functions``  shared column expressions (disruption flag, safe ratios, ...)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      jobs that read tables from a data folder and run operators
* ``streaming``  Structured Streaming versions of ingestion and totals
"""

__version__ = "0.1.0"
