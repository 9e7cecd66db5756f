"""Readers and writers: tables, the flow lake, message topics and executable records."""
