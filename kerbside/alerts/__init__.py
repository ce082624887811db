"""Threshold alerts on routes and suppliers, and the reports that help managers act on them."""
