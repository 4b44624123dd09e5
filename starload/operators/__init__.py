"""DataFrame operators for dimensional warehouses, independent of any specific data model."""
