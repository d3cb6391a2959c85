"""Word jobs over ``text_lines``: tokens, ranked word counts and the approximate top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import keyed, sketches
from quarry.sources.tables import read_table


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every line: line_id, position, token."""
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "line")
    return keyed.tokens(lines, "line", "line_id")


TOKENIZE_LINES_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, string_split(line, ' ') AS t FROM text_lines WHERE line IS NOT NULL)
"""


def word_count_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of every word in the text lines, ranked by count then word."""
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return keyed.word_count_ranked(lines, "line")


WORD_COUNT_RANKED_SQL = """
WITH w AS (
  SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE line IS NOT NULL
), c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT word, count,
       CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank
FROM c
"""


def word_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word directly follows another in the text files, across line ends."""
    return keyed.word_pairs(read_table(spark, base_dir, "text_lines"))


WORD_PAIR_COUNTS_SQL = """
WITH t AS (SELECT source, line_id, unnest(string_split(line, ' ')) AS word, generate_subscripts(string_split(line, ' '), 1) AS i
           FROM text_lines WHERE line IS NOT NULL),
p AS (SELECT word, lead(word) OVER (PARTITION BY source ORDER BY line_id, i) AS next_word FROM t)
SELECT word, next_word, count(*) AS n_pairs FROM p WHERE next_word IS NOT NULL GROUP BY word, next_word
"""


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent words with counts off by at most 0.1% of all tokens."""
    lines = read_table(spark, base_dir, "text_lines").select("line")
    return sketches.approx_top_words(lines, "line", k=100, epsilon=0.001)
