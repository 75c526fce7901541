"""Operators that prepare text corpora for language-model training.

Each module holds one operator over any table with an id and a text column; ``jobs``
applies them to a folder of tables. Inside tasks the operators work on Arrow batches of
whole texts with numpy; Spark does all grouping, joining and shuffling.
"""
