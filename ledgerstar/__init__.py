"""ledgerstar: a Spark-native sales-invoice warehouse.

It turns paginated JSON extracts of an accounting API into typed raw tables,
validates and loads them (full refresh for master data, repeatable date-window
replacement for invoices), and builds a star schema of customer, item, branch,
warehouse and calendar dimensions around a line-level sales fact.  Every step is
a DataFrame transformation, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
