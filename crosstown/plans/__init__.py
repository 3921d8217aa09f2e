"""End-to-end pipelines, from input paths to result tables."""
