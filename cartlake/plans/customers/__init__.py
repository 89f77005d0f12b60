"""Customer identity and purchase behaviour."""
