"""The corpus tests share the session of the other tests."""
