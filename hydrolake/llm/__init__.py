"""Preparing text corpora for training language models, as Spark jobs.

Every operator takes and returns DataFrames and works on whole tables and whole
texts: filtering, near-duplicate removal, decontamination, scoring, tokenising,
packing and sharding. `queries` applies them to the tables of a data set folder.
"""
