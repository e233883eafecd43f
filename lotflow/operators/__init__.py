"""DataFrame -> DataFrame operators over all symbols at once."""
