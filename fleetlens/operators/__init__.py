"""Filters, windowed statistics, location counts and rankings over decoded readings."""
