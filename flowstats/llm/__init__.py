"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents table: fingerprints, benchmark
decontamination, URL and toxicity filters, language identification, tokenised
output, substring and near-duplicate removal, sharding and sequence packing.
``queries`` applies them to a folder of tables.
"""
