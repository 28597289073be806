"""End-to-end jobs that take inputs and output folders and return the results they write."""
