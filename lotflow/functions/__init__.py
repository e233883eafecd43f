"""Column-level building blocks shared by the operators: windows, rounding, text."""
