"""Jobs that build the customer base and analyze customer behavior and relationships."""
