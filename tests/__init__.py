"""Tests for the library. All people, addresses and malformed lines in the test data are synthetic."""
