"""Column-level building blocks: quality rules, event-time parsing, CSV lines."""
