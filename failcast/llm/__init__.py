"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator and the query that applies it to a whole table:
packing, surrogates (personal data), extraction (web pages), resharding,
supervision (quality), pivots (exact top-k search), wavelet (token files),
overlap (near duplicates), merges (byte-level BPE), backoff (language model),
phrases (collocations), negatives (hard negatives) and urls (rules on web addresses).
"""
