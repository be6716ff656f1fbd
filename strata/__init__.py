"""strata: layered table jobs on Spark DataFrames.

The package turns a handful of table jobs into plain functions over Spark
DataFrames: typed loads, threshold labels and grouped counts, Parquet and
transactional-table round trips, and bronze-to-silver layer refreshes run per
deployment target, in batch or as Structured Streaming queries.  Every
function builds a logical plan with the public DataFrame API, so Catalyst and
adaptive execution choose the physical plan, and the same code runs in local
mode and on a cluster.

Sub-packages:

* ``strata.functions``  -- Column expressions (thresholds, labels, scaling,
  stamps, strict integer parsing of text).
* ``strata.operators``  -- DataFrame -> DataFrame operators (derive, rename,
  stamp, count, preview, typing of landed text).
* ``strata.sources``    -- generated, literal and stored inputs.
* ``strata.sinks``      -- guarded overwrites and catalog publishing.
* ``strata.plans``      -- layered refreshes and deployment targets.
* ``strata.streaming``  -- incremental versions of the layers.
* ``strata.jobs``       -- end-to-end jobs over a folder of tables.
"""

from strata.errors import (
    ColumnExistsError,
    FormatMismatchError,
    FormatUnavailableError,
    InvalidNameError,
    LayerFailedError,
    SchemaMismatchError,
    SelfOverwriteError,
)

__all__ = [
    "ColumnExistsError",
    "FormatMismatchError",
    "FormatUnavailableError",
    "InvalidNameError",
    "LayerFailedError",
    "SchemaMismatchError",
    "SelfOverwriteError",
]
