"""Readers for the operational tables, landed CSV exports and JDBC stores."""
