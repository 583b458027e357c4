"""Incremental updates to the film table and the marts from the edit log, without a full reload."""
