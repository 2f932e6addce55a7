"""Readers and writers: stored tables, CSV, JSON, workbooks, JDBC, exports."""
