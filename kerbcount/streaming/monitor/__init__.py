"""The live monitor: congestion alerts, the running average and weather totals."""
