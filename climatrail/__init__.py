"""climatrail: an environmental sensor warehouse on Spark.

Landed all-text tables of sites, devices, readings and heartbeats are typed
(staging), versioned (type-2 histories), joined to the versions in force at
event time, rolled up into daily facts and scored against threshold rules,
with declared data-quality checks between the steps.  Everything is written
with the DataFrame, SQL and Structured Streaming APIs.

Layout:

* ``sources``   -- declared schemas, table readers, the append/replace store.
* ``functions`` -- column-level helpers (casts, version keys, MAC checks).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- the warehouse queries and jobs composed from operators.
* ``streaming`` -- Structured Streaming forms of the incremental loads.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
