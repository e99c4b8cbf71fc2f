"""Operators that prepare text for training language models.

Each module holds one operator as functions of DataFrames, and the job that
applies it to the tables of a folder.
"""
