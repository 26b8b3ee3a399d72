"""rewatch: analytics, recommendations, integrity audits and catalogue jobs for a
catch-up video site, written as Spark DataFrame and Structured Streaming jobs.

Sub-packages:

- ``sources``   declared schemas, typed catalogue loading, snapshots, stream readers
- ``functions`` reusable column expressions (title references, keys, text cards)
- ``operators`` the bulk operators: views, reports, recommendations, audits,
  admission rules, catalogue transitions, sketches
- ``plans``     ready-to-run jobs taking ``(spark, path)``: load, run, write
- ``streaming`` Structured Streaming versions of the arrival checks and counts
"""

from rewatch.sources.catalogue import Catalogue, load_catalogue

__all__ = ["Catalogue", "load_catalogue"]
