"""Vulnerability and patch exposure analytics on Apache Spark.

The package flattens nested exports of an endpoint agent and a network scanner
into typed tables, keeps those tables current (snapshot, upsert, incremental and
streaming loads) and reports on coverage gaps, time to mitigate, severity,
pending patches and application risk.

Layout:

* ``functions``  column expressions shared by the jobs (host keys, times, text clean-up)
* ``sources``    readers for stored tables, landed JSON pages, CSV reports, JDBC
* ``sinks``      table writers: snapshot, append, date replacement, switch, CSV, JDBC
* ``operators``  DataFrame -> DataFrame jobs: normalisation, merges, reconciliation, reports
* ``streaming``  restartable Structured Streaming loads
* ``plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
