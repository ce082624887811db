"""GPS analytics that explain idle and distance alerts: movement, locations and route geometry."""
