"""cdcflow: change-data-capture analytics on Spark.

Keyed logs of row changes are read as DataFrames, collapsed into current-state
tables, joined, regrouped, nested and published as one JSON document per entity,
either as batch snapshots or as continuously maintained Structured Streaming views.

Rows whose members vary per message are carried as ``MAP<STRING, VARIANT>``
(the *column bag*): member presence, JSON nulls and JSON value types survive every
step, and all work stays inside Spark's built-in expressions.
"""

__version__ = "0.1.0"
