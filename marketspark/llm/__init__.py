"""Preparing text corpora for language-model training.

Each module holds one operation over DataFrames of documents, vectors, web
pages or conversations, and a job ``(spark, data_dir)`` that applies it to a
folder of tables:

    warc              deduplicated web archives and their revisit records
    simhash           near-duplicate documents by fingerprint distance
    vector_dups       near-duplicate embeddings by learned binary codes
    toxicity          severity grades from an ordinal regression
    neighbours        nearest vectors by quantised matrix tiles
    substring_dedup   passages repeated across documents
    mixing            repeating sources to reach target weights
    chat              conversations rebuilt from event logs and rendered
    quality           document quality by a factorisation machine
    packing           token sequences of a fixed length with little padding

Work is divided by Spark; functions that run inside tasks use numpy on Arrow
batches. Ship the package to the executors with ``--py-files``.
"""
