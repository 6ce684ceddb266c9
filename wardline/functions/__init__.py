"""Column expressions for parsing strings, splitting CSV lines, and computing dates and rates."""
