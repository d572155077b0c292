"""Composed jobs, publishing, the current-ranking upsert and named queries over a folder of tables."""
