"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and states what it does with
nulls, empty tables and repeated rows:

* ``suffix_dedup``  - removes passages that repeat anywhere in the corpus.
* ``simhash``       - groups near-duplicate documents.
* ``decontaminate`` - finds and removes benchmark items in training text.
* ``language``      - language identification.
* ``quality``       - learned, readable quality rules.
* ``url_filter``    - URL rules and a URL classifier.
* ``warc``          - WARC archives, read even when damaged.
* ``token_files``   - token ids in ORC files.
* ``packing``       - length buckets and token-budget batches.
* ``sharding``      - shards along a Hilbert curve over metadata.
* ``lexical_search`` - the best documents for each item, by their terms.
* ``vector_search`` - nearest neighbours of vectors.
* ``prefix_trie``   - openings that conversations share.

``jobs`` applies them to the tables of a folder.
"""
