"""Machine learning jobs: segmentation, prediction, recommendation and account deduplication."""
