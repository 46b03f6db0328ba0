"""Structured Streaming jobs.

Data can arrive days late and must not be dropped, so watermarks cannot bound a state store. State
is kept in warehouse tables instead, and every micro-batch is applied idempotently. Results do not
depend on arrival order, batch boundaries or restarts.
"""
