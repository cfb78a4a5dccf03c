"""Full-history reports on operations, data quality, trends, sectors and portfolios."""
