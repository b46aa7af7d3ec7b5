"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Per-document operators
add columns to it. Operators that compare documents return one narrow decision row per document,
which :func:`holdfast.llm.corpus.apply_copy_counts` applies back to the documents.

Nothing else in Holdfast depends on this package.
"""
