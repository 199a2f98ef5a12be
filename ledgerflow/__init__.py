"""ledgerflow: debit/credit transaction topics summarised with Spark.

The package turns dumps (or live streams) of keyed JSON transaction records into
validated typed rows, per-company counts and exact per-account totals: all-time,
running, per time window with a grace period, or kept right while keyed
transactions are updated, moved and deleted.  Results can be published on every
change, when a window closes, at a limited rate or on a periodic flush.

Layout
------
``functions``  column expressions: payload decoding, key rendering, numbers.
``sources``    reading topic dumps and consumer offset commits.
``operators``  DataFrame -> DataFrame building blocks (totals, windows, ...).
``plans``      named queries of (spark, base_dir) composed from operators.
``streaming``  Structured Streaming jobs with checkpoints and sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
