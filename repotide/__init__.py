"""repotide: repository-activity analytics on Spark.

Turns polled code-hosting search results and the line feed derived from them
into per-language dashboard figures: record totals, recent pushes, average
stars and the most frequent description words, in batch and streaming form.
"""

__version__ = "0.1.0"
