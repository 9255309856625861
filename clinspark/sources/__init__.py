"""Readers, fixed schemas, warehouse tables and commit-logged batch tables."""
