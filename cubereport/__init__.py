"""Model-output cubes to the eight-column reporting template, on Spark.

Subpackages: ``sources`` (reading exports), ``functions`` (code lists and
column expressions), ``operators`` (cleaning, rules, report shaping, audits,
deliveries, publishing), ``plans`` (profiles, reports, named jobs, preset
runs), ``sinks`` (CSV output) and ``streaming`` (upserts of delivery batches).
"""

__version__ = "0.1.0"
