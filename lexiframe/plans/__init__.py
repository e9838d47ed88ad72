"""Queries over table folders, end-to-end jobs and incremental merges."""
