"""Generic DataFrame operators. Column names are parameters, and inputs are never modified."""
