"""End-to-end plans: named queries over a data folder, and path-based jobs."""
