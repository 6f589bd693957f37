"""Incremental maintenance of the stored lineage and history tables.

Each step of the full pipeline stores its input in a keyed table, bucketed by the step's grouping
key. Only the groups affected by a change are recomputed, and any changed output rows propagate to
the next step. All writes use the caller's transaction, so a refresh is a single atomic commit.
"""
