"""Business reports on traffic, revenue, tariffs, exchange rates and billing."""
