"""Library tests. Tests that use full tables read them from the ``TEST_DATA_DIR`` directory."""
