"""Generic DataFrame operators driven by the catalog."""
