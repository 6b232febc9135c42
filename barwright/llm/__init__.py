"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. In addition to numpy and pyarrow, it requires
`xxhash` (SimHash) and `tokenizers` (byte-level BPE) on the executors.
"""
