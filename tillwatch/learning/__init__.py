"""Models fitted to the till and audit records."""
