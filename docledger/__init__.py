"""docledger: Spark jobs that stage, query and reconcile business documents.

The library covers three document families exchanged with an ERP:

* stock-in import batches posted by clients (token gate, row validation,
  staging, one receipt per request),
* delivery orders (published from ERP tables, received back as response
  envelopes, reconciled and analysed),
* accounting vouchers (parsed into journal lines, balanced, rolled up).

Every job is a plain DataFrame-to-DataFrame function built from native Spark
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and plan joins and aggregations for the data size at hand.
"""

__version__ = "0.1.0"
