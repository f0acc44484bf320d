"""Plain-text queries: tokenization, word counts and line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.operators import text
from covisit.operators.sketches import frequent_words
from covisit.plans.word_count import run_word_count
from covisit.scratch import new_scratch_path
from covisit.sources.tables import read_table
from covisit.sources.text_files import write_text


def tokenize_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per word with its position in the line, using the word count job's tokenization."""
    return text.explode_words(read_table(spark, sf_dir, "corpus_lines"))


TOKENIZE_LINES_SQL = """
SELECT line_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT line_id, string_split(regexp_replace(line_text, ' +$', ''), ' ') AS words
      FROM corpus_lines WHERE NOT regexp_full_match(line_text, ' +'))"""


def word_count_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the word count job end to end, reading text files and writing `word:count` lines."""
    input_path = new_scratch_path(spark, "corpus")
    write_text(read_table(spark, sf_dir, "corpus_lines"), input_path)
    return run_word_count(spark, input_path, new_scratch_path(spark, "word-counts"))


WORD_COUNT_JOB_SQL = f"""
SELECT word, count(*) AS n, word || ':' || count(*) AS output_line
FROM ({TOKENIZE_LINES_SQL}) GROUP BY word"""


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words that account for at least 0.1% of all tokens, using bounded memory."""
    return frequent_words(text.words(read_table(spark, sf_dir, "corpus_lines")))


def line_letter_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all lines, lines containing `a` and lines containing `b` in a single pass."""
    lines = read_table(spark, sf_dir, "corpus_lines")
    return text.count_lines_containing(
        lines, {"lines_with_a": "a", "lines_with_b": "b"}
    )


LINE_LETTER_COUNTS_SQL = """
SELECT count(*) AS n_lines, count(*) FILTER (contains(line_text, 'a')) AS lines_with_a,
       count(*) FILTER (contains(line_text, 'b')) AS lines_with_b
FROM corpus_lines"""
