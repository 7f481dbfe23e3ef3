"""DataFrame -> DataFrame operators, one module per business domain plus shared ones."""
