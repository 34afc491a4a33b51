"""keytally: counting and summing by key over text files and catalog tables, on Spark.

The library tokenizes text, builds word counts and frequency tables, writes them
to text folders or existing catalog tables, and runs user-supplied Python
modules, native libraries and external commands over DataFrames on the workers.
Every job is a DataFrame plan: Catalyst prunes the scan to the columns used,
aggregates partially before each shuffle, and writes in a single action.
"""

from keytally.functions.text import split_tokens, text_lines, token_count
from keytally.operators.aggregate import count_by_key, sum_by_key, word_counts
from keytally.operators.native import native_function
from keytally.operators.pipe import pipe_command, pipe_script
from keytally.operators.project import conform, field_at, select_field
from keytally.operators.sketches import count_quantiles, distinct_estimate, heavy_hitters
from keytally.operators.tokens import explode_tokens, split_column
from keytally.operators.topk import top_k
from keytally.operators.userfn import aggregate_with, reduce_with
from keytally.plans.frequency import count_first_column_job, count_to_table_job
from keytally.plans.wordcount import count_words_to_folder, word_count_space_files, word_count_tab_files
from keytally.sources.sinks import read_pairs, read_positioned_lines, write_lines, write_pairs
from keytally.sources.tables import read_table, save_partitioned, write_table

__all__ = [
    "aggregate_with",
    "conform",
    "count_by_key",
    "count_first_column_job",
    "count_quantiles",
    "count_to_table_job",
    "count_words_to_folder",
    "distinct_estimate",
    "explode_tokens",
    "field_at",
    "heavy_hitters",
    "native_function",
    "pipe_command",
    "pipe_script",
    "read_pairs",
    "read_positioned_lines",
    "read_table",
    "reduce_with",
    "save_partitioned",
    "select_field",
    "split_column",
    "split_tokens",
    "sum_by_key",
    "text_lines",
    "token_count",
    "top_k",
    "word_count_space_files",
    "word_count_tab_files",
    "word_counts",
    "write_lines",
    "write_pairs",
    "write_table",
]
