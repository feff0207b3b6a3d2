"""Test suite. ``TEST_DATA_DIR`` must point to the directory containing the sample tables."""
