"""Reports on readmissions, cost and capacity."""
