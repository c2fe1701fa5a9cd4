"""Composite plans: the dimensional model (staging views, marts) and the loading jobs."""
