"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (or vectors) and returns a
DataFrame; column names are parameters. ``jobs`` applies each of them to the
stored tables of one folder. Nothing else in the library depends on this
package.
"""
