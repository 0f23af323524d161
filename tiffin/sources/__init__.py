"""Readers for the loyalty database, order documents and paginated delivery feed."""
