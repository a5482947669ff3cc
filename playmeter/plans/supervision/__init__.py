"""Platform monitoring: indicators, alert rules, notifications, and historical replay of the same rules."""
