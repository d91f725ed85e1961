"""Column expressions shared by the jobs: time, calendar, ids, text, hashing."""
