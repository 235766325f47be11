"""Analyses of contract coverage over time: spans, lapses, overlaps and timelines."""
