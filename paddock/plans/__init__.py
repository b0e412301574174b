"""Composed plans: the layered build over a feed folder and the batch jobs."""
