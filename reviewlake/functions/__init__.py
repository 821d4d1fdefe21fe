"""Column expressions shared by the operators: tokenizing, JSON record
validation and report-line formatting and parsing."""
