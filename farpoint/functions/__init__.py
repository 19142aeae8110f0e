"""Column expressions shared by the operators: geometry, repeatable draws and parsers."""
