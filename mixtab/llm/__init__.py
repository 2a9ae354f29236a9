"""Corpus preparation for language-model training: quality, deduplication, privacy, mixing and packing.

Every operator takes a DataFrame of documents (or vectors) and returns a DataFrame.  The jobs in
``mixtab.llm.jobs`` apply them with production parameters to the tables of a folder.
"""
