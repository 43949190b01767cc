"""Tests for the reelstats library."""
