"""Operators: functions from DataFrames to DataFrames, for batch and (where noted) streaming.

- ``changelog``: latest / first row per key, changelog filters, retracting regroup counts and sums.
- ``asof``: as-of joins of a feed against a changelog (backward or forward), skew-safe.
- ``intervals``: interval joins and their final outer form, bucketed by the join distance.
- ``joins``: update-stream forms of the outer interval join and of the table-table join; the wait join.
- ``running``: running aggregates and previous-row lookups as two-level scans.
- ``sessions``: inactivity-gap sessions built in two levels, and the row-to-session assignment.
- ``windows``: tumbling and hopping windows, stream time per shard, lateness and retention.
- ``sketch``: a Count-Min sketch kept as a table of cells.
- ``fold``: ordered per-key folds for logic that is sequential within a key.
- ``lookup``: dimension lookups and queries on result tables.
- ``rankings``: top lists of totals that can also fall.
"""
