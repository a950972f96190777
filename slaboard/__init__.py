"""Deadline (SLA) analytics for service-desk ticket exports, built on Spark DataFrames.

The package reads daily spreadsheet exports of open fault tickets (landed as sheet rows or
mailed as workbook attachments), types them, classifies every ticket against its export's
report clock, and builds the backlog reports, history views, mailbox selection and data
quality checks a service desk runs every morning.

Layout:

* ``functions``  column expressions (parsing, labels, lenient numbers, percentages)
* ``sources``    table loading, typed ticket rows, mailbox listings, workbook decoding
* ``operators``  DataFrame -> DataFrame building blocks (filters, counts, subtotals, runs)
* ``plans``      complete jobs taking ``(spark, root)`` where ``root`` holds the tables
* ``streaming``  Structured Streaming versions of ingestion and backlog maintenance
* ``sinks``      report storage with per-date replace semantics
"""

__all__ = ["config"]
