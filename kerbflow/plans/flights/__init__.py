"""Flight arrivals, passenger demand and punctuality."""
