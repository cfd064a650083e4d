"""Column expressions shared by the operators: date parts, ratios, quantiles and text."""
