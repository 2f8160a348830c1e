"""Models trained on the event log with Spark ML and Spark aggregations.

Each predictive model uses a time-based split: it trains on rows before a cutoff and scores later
ones. Actual outcomes are returned alongside the scores, so every run doubles as a backtest.
"""
