"""Jobs that update stored tables incrementally from new batches."""
