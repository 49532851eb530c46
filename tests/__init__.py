"""Test suite for quayside."""
