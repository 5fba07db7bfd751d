"""Priced order lines and the three monthly sales marts built from them."""
