"""Column-expression builders shared by the operators: parsing and geometry."""
