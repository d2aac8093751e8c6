"""monsoon: batch and streaming statistics over daily weather readings, built on PySpark.

The library turns a landed raw reading feed and a station register into typed observations
and answers reporting questions about them (district-month totals, the wettest month, shares
of high-radiation readings, weekly maxima in the hottest months, spells, climatology, ...).
Every job is a lazy ``DataFrame -> DataFrame`` function made of native Spark expressions, so
Catalyst prunes columns, pushes filters and plans partial aggregation on its own.

Layout:
    sources/    readers and writers for the register, the raw feed and the flat export
    functions/  column expressions: text parsing, dates, exact rounding, report text
    operators/  reusable relational building blocks (lookup join, latest-per-key, spells, ...)
    plans/      the end-to-end jobs, and ``catalog`` which runs them over a folder of tables
    streaming/  Structured Streaming versions of ingestion and the running reports
"""

__version__ = "0.1.0"
