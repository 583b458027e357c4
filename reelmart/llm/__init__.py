"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scrubbing and mixing.

The operators take a DataFrame of documents with `doc_id` and `text`; some also read `lang` and `source`. Unless
documented otherwise, they handle edge cases the same way:

- Null text is treated as empty and stays null. Texts are never truncated.
- Each input row produces one output row. Rows with the same `doc_id` and text get the same result.
- Empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Nothing else in the library imports this package.
"""
