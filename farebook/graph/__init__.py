"""Graph algorithms on the taxi zone network.

Trips are read once and aggregated into edges. The algorithms iterate with joins and aggregations,
checkpointing state to shared storage so that losing an executor recomputes at most one step.
"""
