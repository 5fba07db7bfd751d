"""Generic DataFrame transformations with no order-specific business logic."""
