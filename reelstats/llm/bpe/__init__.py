"""Byte-level BPE encoding and decoding of a corpus, matching the ``tokenizers`` library's ids.

`corpus` contains the Spark jobs. Each task pre-tokenizes its texts into words (`splitting`), looks
up frequent words in a memory-mapped transducer (`lexicon`) and applies BPE merges to the rest
(`vocabulary`).
"""
