"""weatherloom: plausible weather records for places, built from station history on Spark.

The package is organised by layer:

* ``functions``  -- ``Column`` expressions (distance, parsing, labels, draws, formatting);
* ``sources``    -- typed readers and delimited / line writers;
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (spatial matching, sampling,
  observation lookups, history analytics, models);
* ``plans``      -- whole jobs that read the input tables and compose operators;
* ``streaming``  -- Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
