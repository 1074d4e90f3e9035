"""wardflow: a Spark-native clinical study feed.

Turns long-form ICU monitor and ventilator readings into pseudonymised,
five-minute study feed records for every enrolled patient at once: label
harmonisation, long-to-wide pivots, exact window medians, an as-of join to the
latest blood gas, ventilation metrics, a fixed 18-field JSON contract, an
outbox, a dispatch ledger and an audit trail.  The same operators run as a
point-in-time batch, as a replay over a period and as Structured Streaming
jobs.
"""

__all__ = ["catalogue", "schemas", "session"]
