"""Operations that prepare text and embeddings for training language models.

Every operator takes and returns DataFrames.  ``queries`` runs them over the
stored tables; nothing else in the library depends on this subpackage.
"""
