"""Current state of each tenant: its customers and its features."""
