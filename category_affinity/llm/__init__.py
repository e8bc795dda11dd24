"""Preparing text corpora for language-model training: filter, link, mix, shard and encode."""
