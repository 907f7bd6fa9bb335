"""Sinks: report text files, JSON folders, JDBC tables and the profile store."""
