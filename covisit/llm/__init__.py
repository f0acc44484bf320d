"""Operators that turn a crawl into training data for language models.

They take a DataFrame of documents with a bigint `doc_id` and a string `text`. Other columns pass
through unchanged, unless an output column of the same name overwrites them, as with `withColumn`.
Each operator documents how it handles nulls, empty texts and duplicate rows. Empty input
produces empty output.
"""
