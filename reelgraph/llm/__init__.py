"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each input row is a separate document, even
if its id is null or duplicated. Operators that annotate documents pass all other columns through,
overwriting any that share a name with an output column.

Nothing else in the library imports this subpackage. Install its dependencies with the ``llm`` extra.
"""
