"""DataFrame-to-DataFrame operators: cleaning, deduplication, numbering,
history merges, as-of lookup and sketches."""
