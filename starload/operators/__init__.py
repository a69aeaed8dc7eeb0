"""Table-independent operators: change compaction, keys, type 2 merge,
point-in-time lookups, the calendar and data-quality checks."""
