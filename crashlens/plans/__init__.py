"""The crash analyses, the report batch and the data-quality jobs."""
