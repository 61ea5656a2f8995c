"""Readers over landing files, landing-line tables and stored tables."""
