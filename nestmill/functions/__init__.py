"""Column functions for JSON text and VARIANT values."""
