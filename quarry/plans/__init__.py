"""Whole runs that combine several operators over inputs loaded once."""
