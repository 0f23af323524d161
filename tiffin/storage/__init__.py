"""Warehouse table definitions, upsert logic and cursors for incremental loads."""
