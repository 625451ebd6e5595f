"""tidepool: harvest, normalise, enrich and synchronise research data on Spark.

The library is a set of DataFrame-to-DataFrame jobs plus a few sources and
sinks.  Every job takes its inputs as DataFrames (or paths) and its
parameters as arguments, so the same code runs on a laptop session and on a
large cluster.  See README.md for the catalogue of jobs.
"""

__version__ = "0.1.0"
