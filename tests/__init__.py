"""Tests for the linkdrift library."""
