"""Generic DataFrame operators. Columns and limits are passed as parameters, with no laptop-specific logic."""
