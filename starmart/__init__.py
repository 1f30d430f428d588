"""Spark jobs that transform raw tables of public assignments into a validated star schema.

``functions`` holds column expressions, ``operators`` domain-neutral DataFrame transformations and ``sources`` the
readers and writers. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

__version__ = "0.1.0"
