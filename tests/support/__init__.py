"""Test data builders and simple, unoptimised reference implementations of the jobs."""
