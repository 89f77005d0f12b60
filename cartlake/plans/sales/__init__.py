"""Reports on revenue, products and order fulfilment."""
