"""Utilities that keep joins, windows and matching parallel under data skew."""
