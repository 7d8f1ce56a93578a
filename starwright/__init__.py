"""starwright: star-schema warehouse building blocks on Spark DataFrames.

The package turns raw operational tables of a film-rental chain into a
staging layer and a core star schema (calendar, versioned disc and employee
dimensions, payment and rental facts), and ships the generic pieces that do
the work: snapshot and watermark extraction, type 2 slowly changing
dimensions, dense surrogate keys, fact builds and integrity checks.

Layout:

* ``sources``   - raw table readers, staging schemas and validation rules
* ``functions`` - column expressions (calendar attributes, date keys, sentinels)
* ``operators`` - generic DataFrame -> DataFrame operators
* ``plans``     - the rental warehouse assembled from the operators, the
  run-directory store, reports and audits
* ``streaming`` - Structured Streaming feeds into the same operators
* ``session``   - session settings sized by input volume

``python -m starwright`` runs the loads from the command line.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
