"""Preprocessing of text and web pages into training data for language models.

Operators take a DataFrame of documents, with ``doc_id`` (bigint) and ``text`` columns, or of pages,
with a ``url`` or ``html`` column. All operators follow the same conventions:

- Null text is treated as empty, and long text is never truncated.
- Ids may be null or duplicated. Each row is a separate document.
- Other columns are never read. Operators that add columns preserve the existing ones, but overwrite
  any with the same name as an output column.
- Empty input produces empty output.

Spark partitions and shuffles the data; tasks run NumPy and Arrow kernels on bounded batches.
Intermediate tables are stored under ``spark.checkpoint.dir``, so losing an executor reruns only its
tasks. Nothing else in the library imports this package.
"""
