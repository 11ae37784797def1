"""Training-data operations on text corpora, one module each.

- ``chat_format``: conversations as token sequences with loss masks.
- ``source_mixing``: repeats and thins documents so that sources meet target shares.
- ``chunked_bpe``: byte-level BPE encoding over overlapping chunks, and decoding.
- ``personal_data``: spans of personal data from voting labelers and a trained classifier.
- ``quality_trees``: quality rules as boosted trees over document statistics.
- ``token_shards``: token ids in compressed wavelet-matrix files.
- ``simhash_groups``: near-duplicate groups by SimHash and covering bit masks.
- ``bin_minhash``: packed one-permutation MinHash fingerprints.
- ``language_vectors``: language identification with hyperdimensional profiles.
- ``quality_classifier``: naive Bayes support vector machine for text quality.
- ``block_names``: exact duplicates by naming blocks and pairs of names.
- ``conversation_repair``: the cheapest edits that give conversations a valid order of turns.
- ``phrase_trees``: collocations from suffix trees built in independent groups of prefixes.

Every module has a general operator on DataFrames and a job
``job(spark, tables_dir, **params) -> DataFrame`` that runs it on the stored tables.
Nothing else in the package imports this subpackage.
"""
