"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the query
that applies it to the landed ``documents`` (or ``embeddings``) table:
language identification, near-duplicate joins, repeated-passage removal,
benchmark decontamination, personal data, toxicity, quality, packing, vector
search, chat formatting, phrase mining and resampling towards a target.  ``arrow_text`` and ``suffixes`` hold the helpers they share.

Operators read the column ``text`` and identify rows by ``doc_id``; both names
are parameters.  A null text counts as empty unless the operator says otherwise.
"""
