"""Generic ``DataFrame -> DataFrame`` operators with no order- or product-specific logic."""
