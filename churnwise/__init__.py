"""churnwise: churn and retention analytics over product event logs, on Spark.

The package is a set of DataFrame -> DataFrame operators (``churnwise.operators``),
column helpers (``churnwise.functions``), readers and versioned writers
(``churnwise.sources``), end-to-end jobs (``churnwise.plans``) and a Structured
Streaming rescore (``churnwise.streaming``).
"""

__version__ = "0.1.0"
