"""Word counting over text columns.

Tokens are produced by a JVM-side regular expression and exploded; the count is
a partial aggregation, so frequent words are combined inside each task before
the single hash exchange on ``word``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import tokens


def token_rows(df: DataFrame, text_col: str = "value") -> DataFrame:
    """One row ``(word)`` per token occurrence of ``text_col``."""
    return df.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_counts(df: DataFrame, text_col: str = "value") -> DataFrame:
    """``(word, n)``: occurrences of every distinct token; empty lines add nothing."""
    return token_rows(df, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_name, n, line_numbers)``: where every token of numbered
    lines stands.  ``n`` counts its occurrences in the file, ``line_numbers``
    lists the lines that hold it, ascending and once each."""
    found = lines.select("file_name", "line_no", F.explode(tokens(F.col("value"))).alias("word"))
    by_line = found.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("line_numbers")
    )


# The expected results as SQL (DuckDB, tables as views under their own names): token counts
# of every text line, and of every stored review text.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

REVIEW_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM stored_review)
GROUP BY word
"""

# Words making up at least 0.1% of all tokens, counted exactly.
FREQUENT_WORDS_SQL = r"""
WITH t AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines),
     c AS (SELECT word, count(*) AS n FROM t GROUP BY word)
SELECT word, CAST(n AS DOUBLE) AS n_est
FROM c
WHERE n >= ceil(0.001 * (SELECT count(*) FROM t))
"""

WORD_INDEX_SQL = r"""
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_numbers
FROM (SELECT file_name, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_name
"""
