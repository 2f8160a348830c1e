"""Graphs derived from the event log: page transitions, shared sessions and co-enrolment.

Iterative algorithms checkpoint their state to shared storage after every iteration, so losing an
executor requires recomputing at most part of one iteration.
"""
