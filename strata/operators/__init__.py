"""Reusable DataFrame operators: per-group winners, ratios to group means,
latest-record deduplication and merges, statistics, bounded broadcasts and
breadth-first graph search. Each is written so that no group is gathered whole
into one task: aggregates combine partially before the shuffle, and joins
against per-group results are left to adaptive execution, which broadcasts a
side only after measuring it and splits skewed partitions otherwise."""
