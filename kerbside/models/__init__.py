"""Models that complement the alerts: order risk, route duration, volume forecasts, zones and anomaly detection."""
