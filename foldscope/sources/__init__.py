"""Readers for structure files, tool TSV output, the stats table and tar archives."""
