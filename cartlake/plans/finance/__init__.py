"""Financial reporting and reconciliation across orders, payments and refunds."""
