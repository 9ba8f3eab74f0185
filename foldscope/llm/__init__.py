"""Text operators for preparing training corpora: tokenising, filtering, near and exact dedup.

Operators take DataFrames with an integer document id and a text column; each module states what
it does with nulls, empty texts and repeated rows.
"""
