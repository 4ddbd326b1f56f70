"""Recruiting business logic as DataFrame transformations. `hirelens.plans` binds them to stored tables."""
