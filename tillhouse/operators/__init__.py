"""Generic DataFrame transformations that are independent of the retail data model."""
