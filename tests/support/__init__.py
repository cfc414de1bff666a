"""Helpers that build small input tables and compare results."""
