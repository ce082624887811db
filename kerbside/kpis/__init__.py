"""From orders, route plans, GPS pings and defects to the route-day scoreboard."""
