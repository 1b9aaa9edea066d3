"""Column expressions: unit conversion, rounding, keyed random draws and geometry."""
