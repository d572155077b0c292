"""Tests of the library; the data folder comes from TEST_DATA_DIR."""
