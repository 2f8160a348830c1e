"""Streaming jobs that incrementally update stored tables as events arrive.

The jobs use no watermarks, so an event that arrives days late still updates its hour or day. State
is therefore never evicted. It is kept in Spark's state store, or in a stored table from which each
micro-batch reads only the affected part.

Each job takes a streaming DataFrame and a store and returns the started query. By default it
processes all available data and stops; with ``every="1 minute"`` it keeps running at that trigger
interval.
"""
