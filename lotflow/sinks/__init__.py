"""Writers of the stored tables and reports."""
