"""Patient-level jobs: record history, stays over time and identity resolution."""
