"""Readers for the warehouse tables, the raw feed and the literal seed."""
