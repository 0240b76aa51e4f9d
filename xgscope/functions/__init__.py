"""Column expressions shared by the operators: rounding, text, dates, seasons, dict parsing."""
