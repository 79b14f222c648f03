"""Whole jobs and the query catalog: each takes a session and a data folder."""
