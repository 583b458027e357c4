"""Analytics on the cleaned film data: dashboard metrics and reports on films, people and releases."""
