"""Skew-resistant DataFrame operators that stay parallel when one key holds most of the rows."""
