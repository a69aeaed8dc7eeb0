"""Reads and writes: declared-schema scans, snapshot folders, partitioned
fact writes, acknowledgement tables and JDBC."""
