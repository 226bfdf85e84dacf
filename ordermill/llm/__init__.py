"""Operators that turn raw documents and web pages into training data for language models.

Inputs are DataFrames of documents (`doc_id`, `text`, `source`) or pages (`page_id`, `url`, `html`). Null text is
treated as empty, text is never truncated, and extra columns do not affect an operator's behavior.
"""
