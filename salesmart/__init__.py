"""Sales warehouse on Spark.

Turns raw point-of-sale receipt lines and daily sales plans into a dimensional
warehouse: typed staging, deterministic keys, zero-value duplicate receipt
versions set aside, dimensions and facts, data-quality checks and a daily
plan-versus-actual mart. Every step is a DataFrame function; I/O sits at the
edges (see ``salesmart.sources`` and ``salesmart.plans``).
"""

__version__ = "0.1.0"
