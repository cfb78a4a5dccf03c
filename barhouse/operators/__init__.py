"""Warehouse DataFrame transformations and their shared skew-safe helpers."""
