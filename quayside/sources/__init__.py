"""Readers for the landing area, its file formats and its notifications."""
