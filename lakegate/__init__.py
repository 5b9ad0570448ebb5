"""lakegate: quality-gated, incrementally loaded event tables on Spark.

Raw shop events land in Bronze, six declarative quality rules split them into
Silver (passed) and Quarantine (failed, with reasons), a per-rule outcome log
records every run, and purchases roll up into a versioned daily revenue table
(Gold) whose earlier states stay readable.  Everything is expressed with the
DataFrame API and Spark SQL so Catalyst plans the scans, joins and aggregates.
"""

__version__ = "0.1.0"
