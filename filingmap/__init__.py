"""Geographic interest analytics over filing-site request logs, built on Spark.

The package turns daily web-server request logs into a date-partitioned fact of
request counts per company and city, and answers report, search and audit
queries over that fact and the raw logs. Every job is a DataFrame plan; Python
runs inside tasks only where Spark has no built-in operator (unzipping
archives, a per-partition heavy-hitter summary).

Subpackages:

* ``functions``: column expressions (address masking, company-key repair,
  IPv4 parsing, title case, strict dates).
* ``sources``: table loaders, log CSV files, zip archives, the fact store and
  relational export.
* ``operators``: DataFrame-to-DataFrame building blocks (geolocation, rollup,
  reports, audits, approximate and iterative analytics).
* ``plans``: ready-to-run jobs that read a folder of tables and return a
  DataFrame, one per supported query.
* ``streaming``: incremental jobs over files that keep arriving.
"""

__version__ = "0.1.0"
