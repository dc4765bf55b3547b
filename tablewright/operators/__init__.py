"""Reusable table operators. Each takes and returns DataFrames and is made of
built-in Spark operations, so Catalyst plans and optimizes the whole chain."""
