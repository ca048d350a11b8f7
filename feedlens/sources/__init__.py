"""Readers and writers: typed log scans, ingest with quarantine, tables, outbox and JDBC."""
