"""Structured Streaming versions of the funnel report and the user tags."""
