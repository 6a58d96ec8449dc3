"""Text corpus preprocessing for LLM training. Nothing else in starsift depends on this package.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless noted
otherwise, null text is treated as empty, duplicate rows produce duplicate results, empty input
produces empty output, and an added column overwrites an input column of the same name. Other input
columns are passed through or ignored, regardless of their names.

Operators run their corpus-wide computations eagerly and materialize the results in the shared
directory set by `spark.checkpoint.dir`, so they survive executor loss.
"""
