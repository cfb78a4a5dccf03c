"""Serving layer for warehouse reads. Each function processes a full table of requests in one job.

``latest`` always refers to one row of metrics per stock, computed by ``operators.metrics`` from either
clean bars or the stored metrics table.
"""
