"""Readers and writers: stored tables, API extracts, CSV landings, JDBC, REST."""
