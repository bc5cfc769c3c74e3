"""ledgermatch: payment-ledger reconciliation and failure analytics on Spark.

The package compares a payment gateway's transaction log with a processor's
settlement records, labels every disagreement, and reports failure, delay,
trend and user metrics.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so Catalyst plans the
work and it runs unchanged from a laptop to a large cluster.

Sub-packages:

* ``sources``   -- typed readers for the ledger tables and delivered CSV feeds
* ``functions`` -- column expressions shared by the operators (rates, delays, labels)
* ``operators`` -- the reports themselves (quality, reconciliation, failures, ...)
* ``plans``     -- whole jobs that write their outputs and can be re-run safely
* ``streaming`` -- Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
