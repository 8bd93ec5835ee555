"""Column expressions for measures, dates, coordinates and labels."""
