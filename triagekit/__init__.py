"""Spark-native analytics for trauma-registry triage.

The package answers one question at scale: which injured patients needed rapid
or helicopter transport, and how often was a helicopter used without need.  It
merges and normalises raw registry extracts, repairs and imputes locations,
dates and coma-scale readings, derives age, vital-sign, distance and outcome
features, runs statistical tests, fits classifiers and points scorecards, and
scores calculator requests in batch or as a stream.

Layout:

* ``functions``  - scalar ``Column`` builders (text, dates, geo, clinical rules).
* ``sources``    - typed scans of the raw tables and lookups, and table sinks.
* ``operators``  - ``DataFrame -> DataFrame`` operators, usable with
  ``df.transform``.
* ``plans``      - named jobs composed from operators; each takes a Spark session
  and the folder holding the input tables.
* ``streaming``  - Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
