"""End-to-end jobs that compose operators and commit the results to a database."""
