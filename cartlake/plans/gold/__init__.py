"""Gold reporting layer, loaded from Silver."""
