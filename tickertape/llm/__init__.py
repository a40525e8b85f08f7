"""Preparing text corpora for language-model training on Spark.

Each module is one operator on DataFrames; ``jobs`` applies them to the stored
tables ``documents``, ``embeddings``, ``pages`` and ``labels``.

``toxicity``     ordinal severity model over sparse word features
``quality``      hashed n-gram log-likelihood ratio against a trusted corpus
``language``     language of web pages from text, markup, address and host
``secrets``      credentials in text, by rules and a small convolutional network
``similar_sets`` near-duplicate documents by exact set-similarity signatures
``repeats``      passages repeated across documents
``neighbors``    near-duplicate vectors by lattice hashing
``revisits``     not-modified web captures resolved to earlier responses
``mixing``       documents repeated or thinned to target source weights
``packing``      length buckets with least padding, and batches inside them
``quality_network`` quality by a small convolutional network over the bytes of a text
``resampling``   documents drawn by their likeness to a target distribution
``collocations`` phrases whose words belong together
"""
