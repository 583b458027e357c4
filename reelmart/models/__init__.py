"""Warehouse models: three staging views that clean the raw tables, and the marts built on them."""
