"""Preparing text corpora for language-model training, as Spark jobs.

``packing``, ``token_files`` and ``sentencepieces`` turn texts into token ids;
``suffix_dedup``, ``jaccard_join`` and ``fingerprints`` find repeated and
near-identical text, ``simhash`` does so by fingerprints of 64 bits;
``quality`` scores documents, ``secrets`` finds
credentials and ``kdtree`` searches vectors. ``chat`` renders conversations,
``repair`` puts their turns in order and ``prefix_trie`` finds what they share.
``hashing``, ``repeats``, ``components`` and ``encoding`` are what they share.
Nothing outside this package imports it.
"""
