"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns): token files, near-duplicate groups, repeated passages,
site boilerplate, benchmark contamination, language-model scores, licences,
quality rules, a quality classifier, source mixing and phrases. Two work on
conversations (``conv_id``, ``turn``, ``role``, ``text``): a trie of shared
openings and formatting as training text. ``jobs`` applies the document
operators to the tables of a dataset folder.
"""
