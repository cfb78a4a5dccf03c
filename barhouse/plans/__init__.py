"""Jobs that combine operators with warehouse writes, logging and failure handling."""
