"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents or pages;
``queries`` applies them to whole tables of a folder.
"""
