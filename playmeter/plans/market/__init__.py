"""Market analytics: audience, discounts, rankings, estimates and models."""
