"""Operators that transform crawled pages, documents and chats into training data for language models.

All operators take and return DataFrames and follow three conventions. Text is never truncated. Empty input produces
an empty result with the normal output schema. Operators that add columns overwrite columns of the same name and
preserve the rest, while operators that only filter rows return all columns unchanged.
"""
