"""Intermediate steps of the four reports, for debugging unexpected results."""
