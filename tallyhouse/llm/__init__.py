"""Corpus preparation for language model training: archives, filtering, near-deduplication, mixing and tokenization.

Operators resolve their inputs by column name: `doc_id`, `text`, `lang` and `source` for documents, `page_id`, `url`
and `html` for pages, `vec_id` and `embedding` for vectors. Operators that add columns preserve all input rows,
including duplicates, and all other columns; an input column with the same name as an added one is overwritten. Null
text is treated as empty, and an empty input produces an empty result. Unless an operator documents otherwise, words
are delimited by ASCII whitespace.
"""
