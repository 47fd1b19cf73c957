"""homelens: Spark jobs that take housing records from raw relational tables to evaluated
regression models of a home-value estimate's error.

Subpackages:

* ``sources``   -- reading the source tables, the cached extract, CSV and JDBC connectors.
* ``functions`` -- column expressions and small scalar helpers (distribution tails).
* ``operators`` -- general, column-parameterised DataFrame operators: relational steps,
  profiling, cleaning, feature work, clustering, hypothesis tests, regression, chart data.
* ``plans``     -- the housing project's jobs, which wire operators to the project's presets.
* ``streaming`` -- incremental and Structured Streaming versions of the extract jobs.
"""

__version__ = "0.1.0"
