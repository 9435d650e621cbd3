"""Models of fares, durations, tips and demand.

Every model first reduces all trips to sufficient statistics in one pass, so the cost of fitting
doesn't grow with the number of trips.
"""
