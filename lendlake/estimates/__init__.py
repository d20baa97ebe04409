"""Approximate statistics from bounded-size summaries, and sampling jobs."""
