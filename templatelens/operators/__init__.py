"""Generic DataFrame operators, independent of templates and warehouses."""
