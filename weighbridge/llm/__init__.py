"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Each operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column. Unless
documented otherwise, other columns pass through, output columns overwrite input columns of the same
name, null text is treated as empty, and an empty input gives an empty result.
"""
