"""Reports on revenue, demand and routes. Each takes raw trips and returns a DataFrame."""
