"""Deterministic jobs that train models on the inspection histories and the register.

The features have low cardinality, so Spark first counts the rows per distinct feature pattern.
Fitting on those weighted patterns is equivalent to fitting on the rows, and its cost does not grow
with the row count.
"""
