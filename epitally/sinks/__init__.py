"""Output sinks. Every write can be retried after a failure without duplicating rows."""
