"""Incremental jobs over continuously arriving files.

Late data must never be dropped, so no watermarks are used. Per-key state is kept in Spark's state
store, and each micro-batch writes only its changed rows to a
:class:`~shelfsift.sinks.changes.ChangeFeed`. In two streams a late row can retract an earlier result,
which a running aggregate cannot express, so they read their history from change feeds instead.

Results do not depend on arrival order, and replaying a micro-batch after a restart is idempotent.
"""
