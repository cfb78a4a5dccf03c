"""Readers and writers for input tables, vendor responses, landing folders and warehouse tables."""
