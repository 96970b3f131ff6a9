"""Clustering of all incidents in space and cyclic time, using Euclidean distance on standardised features."""
