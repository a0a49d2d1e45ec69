"""Preparing text corpora for language-model training: filtering, deduplication, mixing and encoding.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and,
where it needs them, ``lang`` and ``source``); :mod:`meteovisit.llm.jobs`
applies them to a folder of Parquet tables.  Nothing else in the library
imports this subpackage.
"""
