"""Congestion analysis on the archive: episodes, rankings and road network patterns."""
