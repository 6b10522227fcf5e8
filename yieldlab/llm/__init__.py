"""Operators for preparing text corpora at scale.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the tables of a data folder. Text work runs on whole
Arrow buffers inside Spark tasks; Spark does the partitioning and shuffling.
"""
