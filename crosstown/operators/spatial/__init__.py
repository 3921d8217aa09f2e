"""Planar spatial joins computed on line segments using a grid index."""
