"""Ratings and connected components computed from the full match graph."""
