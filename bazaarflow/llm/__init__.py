"""Text corpus jobs: cleaning, deduplicating, scoring, mixing and encoding documents.

Each module holds one operator on a ``documents`` or ``pages`` table;
``queries`` has a function of (spark, data_dir) for each, with the parameters
used in production.
"""
