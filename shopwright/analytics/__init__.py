"""Reports on sales, customers, fulfilment and site traffic, computed from the raw sources."""
