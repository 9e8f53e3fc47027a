"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (integer ``doc_id`` and ``text``) or web pages (integer
``page_id``, ``url`` and ``html``). Reporting operators ignore all other columns, regardless of
their names. The ``drop_...`` operators filter rows and leave all columns unchanged. Empty input
produces an empty result.

Nothing else in the library depends on this package.
"""
