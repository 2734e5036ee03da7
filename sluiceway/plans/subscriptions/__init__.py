"""Reports on subscriptions, their subscribers and their payments."""
