"""Algorithms on undirected graphs represented as vertex and edge DataFrames."""
