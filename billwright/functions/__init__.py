"""Column expressions shared by the operators: JSON, money, text, dates, arrays and conditions."""
