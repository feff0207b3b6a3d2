"""Tests for the corpus preparation operators."""
