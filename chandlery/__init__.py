"""Retail analytics for a chain of boat-supply stores, built on PySpark.

The package turns raw ERP exports (orders, lines, payments, stock ledger,
returns, customer change logs and raw CSV files) into business answers:
data-quality audits, loyal customers and their favourite category, weekday
sales over a complete calendar, moving-average demand backtests and an
item-to-item cosine recommender.

Layout:

* ``sources``   -- reading the exported tables, versioned publishing of outputs.
* ``functions`` -- column expressions shared by every job (text codes, money
  rounding, calendar helpers, identifier normalisation, value-type tests).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- whole jobs over a folder of tables, one function per report.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
