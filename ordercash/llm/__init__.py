"""Operators that turn raw text into training data for language models.

Cleaning (``main_text``, ``quality``, ``toxicity``, ``licenses``), duplicate
and leak removal (``simhash``, ``decontamination``), search (``top_k``), chat
data (``tool_calls``) and output (``packing``, ``token_files``). ``queries``
applies each to the tables of a folder. Nothing outside this package imports it.
"""
