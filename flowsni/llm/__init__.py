"""Preparing text corpora for language-model training: de-duplication, decontamination, secret
scans, language identification, page text, sharding and sequence packing, all as Spark jobs."""
