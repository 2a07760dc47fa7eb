"""Data factory deployment templates: parsing, shredding, history and lineage."""
