"""Column expressions: money, calendar, delivery, text and distance."""
