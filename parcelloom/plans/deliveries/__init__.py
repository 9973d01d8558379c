"""Reports on parcel destinations, routes and delivery times."""
