"""End-to-end jobs over a folder of stored tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(one Parquet table per name) and returns a DataFrame.  Jobs that store
tables write them into a new folder under the session's shared work folder
(``spark.checkpoint.dir``) and return a fresh read of what they stored.

* :mod:`strata.jobs.people`      -- the people analysis: age groups, counts,
  round trips, layered refresh.
* :mod:`strata.jobs.people_text` -- typing landed people text with a quarantine.
* :mod:`strata.jobs.numbers`     -- the stamped id job and the layered numbers
  refresh per deployment target, with publishing and export.
* :mod:`strata.jobs.tables`      -- the same operators on the shared sales and
  events tables.
"""
