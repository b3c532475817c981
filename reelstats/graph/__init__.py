"""Analyses of the bipartite graph that links users to the movies they rated.

Iterative algorithms keep their state in scratch tables and collect only a few aggregates to the
driver per iteration. A node's links are never gathered into a single task.
"""
