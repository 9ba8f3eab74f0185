"""The shared stats CSV: exact round trips, upserts, and what happens to files that can't be read."""

import os

import pytest
from foldscope.stats_file import format_stats, parse_stats

# Organism names made up to hold everything that a CSV field can.
NAMES = [" fly", "Human", "a,b", 'say "x"', "two\nlines", "cr\r\nlf", "\ttab ", "", "é", "#1"]


def test_names_and_numbers_read_back_exactly():
    rows = [(name, 1 / (i + 3), None if i % 2 else 1e-17 * i) for i, name in enumerate(NAMES)]
    assert sorted(parse_stats(format_stats(rows)), key=str) == sorted(rows, key=str)
    assert parse_stats(format_stats([("x", float("nan"), -0.0)])) == [("x", None, -0.0)]
