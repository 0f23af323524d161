"""Test suite for the tiffin library."""
