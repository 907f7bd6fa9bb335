"""Operators: DataFrame-to-DataFrame building blocks of the reports, tags,
profiles, identity graph, geo cache, estimates and generic operations."""
