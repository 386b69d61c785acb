"""Operators that transform a table of documents (``doc_id``, ``text``) into training data for language models.

Each operator module starts with a job that runs it on the ``documents`` table in a data directory. Tokenizer files
are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.

Nothing else in the library depends on this package.
"""
