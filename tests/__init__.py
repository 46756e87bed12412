"""Tests that compare the library against pure Python reference implementations."""
