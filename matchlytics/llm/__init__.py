"""Text and embedding preprocessing for language-model training.

The operators take documents (``doc_id``, ``text``) or embeddings (``vec_id``, ``embedding``) as
DataFrames. They select only their required columns, so extra input columns never collide with
internal ones. ``queries`` runs each operator on a directory of tables. Nothing else in the library
depends on this subpackage.
"""
