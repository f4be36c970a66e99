"""Preparation of text corpora for language-model training.

Operators over a table of documents (or web pages): toxicity scoring, shard
assignment, license notices, near-duplicates, benchmark decontamination, URL
filtering, main-text extraction, source mixing, repetition rules, token
output, hard negatives, fingerprints and runs of repeated words.  Each module holds one operator with its own parameters;
``ratecast.llm.queries`` applies them to the tables of a data folder.
"""
