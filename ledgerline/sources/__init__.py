"""Readers for the warehouse's inputs: stored tables, ';' transaction files,
workbooks, JDBC tables, and the routing of a drop folder's files to feeds."""
