"""Preparation of text corpora for language-model training: cleaning,
duplicate removal, quality and language models, tokenization and checks.

Every operator takes a DataFrame with an id and a text column.  A text that is
null counts as empty unless the operator says otherwise.
"""
