"""Dashboard tables on stations, drivers, lateness, defects and suppliers."""
