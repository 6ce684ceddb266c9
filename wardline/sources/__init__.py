"""Data sources and sinks: landing directories, stored tables and temporary storage."""
