"""Row-level building blocks: column expressions and vectorized term counting on Arrow batches."""
