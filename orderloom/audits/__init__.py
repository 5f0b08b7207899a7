"""Read-only audits of source files, staged batches and loaded data."""
