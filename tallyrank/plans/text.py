"""Text-counting jobs over a data folder.

Each job takes a session and the folder holding the tables and returns the
result DataFrame. Jobs whose result is a file report also accept an output
path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators import association, bursts, counting, phrases, sketches
from tallyrank.sources.scratch import store
from tallyrank.sources.sinks import write_counts
from tallyrank.sources.tables import read_table
from tallyrank.sources.text import dictionary_tokens, read_text_lines, split_text_lines

TOP_K = 100


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary_tokens(read_table(spark, data_dir, "dictionary_lines"))


def _written(counts: DataFrame, output: str | None, key: str) -> DataFrame:
    """Write counts to ``output`` if there is one; they are computed once for it and the caller."""
    if output is not None:
        counts = store(counts, "counts").df
        write_counts(counts, output, key)
    return counts


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whitespace-token frequencies of the corpus; optionally written as key-tab-count text."""
    counts = counting.word_count(_corpus(spark, data_dir))
    return _written(counts, output, "word")


def bigram_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Adjacent whitespace-token pair frequencies; optionally written as key-tab-count text."""
    counts = counting.bigram_count(_corpus(spark, data_dir))
    return _written(counts, output, "bigram")


def dictionary_word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Word-boundary token frequencies restricted to the dictionary's tokens."""
    counts = counting.dictionary_word_count(_corpus(spark, data_dir), _dictionary(spark, data_dir))
    return _written(counts, output, "word")


def dictionary_word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-restricted counts over stored documents, with benchmark passages as dictionary."""
    doc_lines = split_text_lines(read_table(spark, data_dir, "documents"))
    bench_lines = split_text_lines(read_table(spark, data_dir, "benchmark"), id_col="item_id")
    return counting.dictionary_word_count(doc_lines, dictionary_tokens(bench_lines))


def boundary_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.boundary_token_count(_corpus(spark, data_dir))


def word_count_excluding_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.word_count_excluding_dictionary(
        _corpus(spark, data_dir), _dictionary(spark, data_dir)
    )


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.dictionary_coverage(_corpus(spark, data_dir), _dictionary(spark, data_dir))


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary's distinct word-boundary tokens."""
    return _dictionary(spark, data_dir)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.top_k(counting.word_count(_corpus(spark, data_dir)), "cnt", TOP_K, "word")


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.top_k(counting.bigram_count(_corpus(spark, data_dir)), "cnt", TOP_K, "bigram")


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent whitespace tokens of every corpus file."""
    return counting.top_words_per_file(_corpus(spark, data_dir), k)


def top_words_per_day(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent whitespace tokens of every UTC day of writing."""
    return counting.top_words_per_day(_corpus(spark, data_dir), k)


def trending_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Words used unusually often on a day, compared with the seven days before it."""
    return association.trending_words(_corpus(spark, data_dir), k)


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a word was in much heavier use than over the whole time span."""
    return bursts.word_bursts(_corpus(spark, data_dir))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of any length that recur in a twentieth of all files."""
    return phrases.repeated_phrases(_corpus(spark, data_dir))


def word_count_of_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``word_count`` over plain text files."""
    return _written(counting.word_count(read_text_lines(spark, folder)), output, "word")


def bigram_count_of_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``bigram_count`` over plain text files."""
    return _written(counting.bigram_count(read_text_lines(spark, folder)), output, "bigram")


def bigram_collocations(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k word pairs of a folder of plain text files that most look like fixed phrases."""
    return association.collocations(read_text_lines(spark, folder), k)


def bigram_next_word_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.bigram_next_word_probability(_corpus(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.word_document_frequency(_corpus(spark, data_dir))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.corpus_stats(_corpus(spark, data_dir))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return counting.whitespace_token_rows(_corpus(spark, data_dir))


def split_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents read back as line records: doc_id, line_no, line."""
    return split_text_lines(read_table(spark, data_dir, "documents"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = counting.words(_corpus(spark, data_dir))
    return sketches.approx_distinct(tokens, "word", "n_distinct_estimate")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = counting.words(_corpus(spark, data_dir))
    return sketches.frequent_items(tokens, "word", support=0.001).select(
        "word", F.col("cnt_estimate").cast("double")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used to check the jobs above.
# ---------------------------------------------------------------------------

# Whitespace tokens of each corpus line.
_TOKENS_SQL = r"""(SELECT path, byte_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w
                   FROM corpus_lines)"""

# Word-boundary tokens: word runs isolated between LF marks, empty pieces dropped.
_BOUNDARY = r"""list_filter(string_split(regexp_replace({col},
    '[ \t\n\x0B\f\r]*([\p{{L}}\p{{Nd}}\p{{Mn}}_]+)[ \t\n\x0B\f\r]*', chr(10) || '\1' || chr(10), 'g'),
    chr(10)), lambda x: x <> '')"""

_DICTIONARY_SQL = f"""(SELECT DISTINCT unnest({_BOUNDARY.format(col='line')}) AS word FROM dictionary_lines)"""
_CORPUS_BOUNDARY_SQL = f"""(SELECT unnest({_BOUNDARY.format(col='line')}) AS word FROM corpus_lines)"""

WORD_COUNT_SQL = f"SELECT w AS word, count(*)::BIGINT AS cnt FROM {_TOKENS_SQL} GROUP BY w"

BIGRAM_COUNT_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines),
p AS (SELECT toks[i] || ' ' || toks[i + 1] AS bigram FROM t, range(1, len(toks)) r(i))
SELECT bigram, count(*)::BIGINT AS cnt FROM p GROUP BY bigram
"""

BOUNDARY_TOKEN_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM {_CORPUS_BOUNDARY_SQL} GROUP BY word"

DICTIONARY_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM {_CORPUS_BOUNDARY_SQL}
WHERE word IN (SELECT word FROM {_DICTIONARY_SQL}) GROUP BY word
"""

WORD_COUNT_EXCLUDING_DICTIONARY_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt FROM {_CORPUS_BOUNDARY_SQL}
WHERE word NOT IN (SELECT word FROM {_DICTIONARY_SQL}) GROUP BY word
"""

DICTIONARY_COVERAGE_SQL = f"""
WITH c AS (SELECT word, count(*)::BIGINT AS cnt FROM {_CORPUS_BOUNDARY_SQL} GROUP BY word)
SELECT d.word, coalesce(c.cnt, 0)::BIGINT AS cnt, coalesce(c.cnt, 0) > 0 AS in_corpus
FROM {_DICTIONARY_SQL} d LEFT JOIN c USING (word)
"""

READ_DICTIONARY_SQL = f"SELECT word FROM {_DICTIONARY_SQL}"

DICTIONARY_WORD_COUNT_DOCUMENTS_SQL = r"""
WITH dl AS (SELECT unnest(string_split(regexp_replace(text, '(\r\n|\r|\n)$', ''), chr(10))) AS line
            FROM (SELECT regexp_replace(text, '\r\n|\r', chr(10), 'g') AS text FROM documents
                  WHERE text IS NOT NULL AND text <> '')),
bl AS (SELECT unnest(string_split(regexp_replace(text, '(\r\n|\r|\n)$', ''), chr(10))) AS line
       FROM (SELECT regexp_replace(text, '\r\n|\r', chr(10), 'g') AS text FROM benchmark
             WHERE text IS NOT NULL AND text <> '')),
""" + f"""
dw AS (SELECT unnest({_BOUNDARY.format(col='line')}) AS word FROM dl),
bw AS (SELECT DISTINCT unnest({_BOUNDARY.format(col='line')}) AS word FROM bl)
SELECT word, count(*)::BIGINT AS cnt FROM dw WHERE word IN (SELECT word FROM bw) GROUP BY word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
SELECT w AS word, count(DISTINCT path)::BIGINT AS n_files, count(*)::BIGINT AS cnt
FROM {_TOKENS_SQL} GROUP BY w
"""

CORPUS_STATS_SQL = r"""
WITH t AS (SELECT path, line, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines),
p AS (SELECT toks[i] || ' ' || toks[i + 1] AS bigram FROM t, range(1, len(toks)) r(i)),
w AS (SELECT unnest(toks) AS w FROM t)
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND len(toks) = 0)::BIGINT AS n_blank_lines,
       count(DISTINCT path)::BIGINT AS n_files,
       coalesce(sum(len(toks)), 0)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT w) FROM w)::BIGINT AS n_distinct_words,
       coalesce(sum(greatest(len(toks) - 1, 0)), 0)::BIGINT AS n_bigrams,
       (SELECT count(DISTINCT bigram) FROM p)::BIGINT AS n_distinct_bigrams
FROM t
"""

BIGRAM_NEXT_WORD_PROBABILITY_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM corpus_lines),
p AS (SELECT toks[i] AS first_word, toks[i + 1] AS next_word FROM t, range(1, len(toks)) r(i)),
c AS (SELECT first_word, next_word, count(*)::BIGINT AS cnt FROM p GROUP BY ALL)
SELECT first_word, next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY first_word) AS prob FROM c
"""

SPLIT_TEXT_LINES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(text, '\r\n|\r', chr(10), 'g') AS t FROM documents
           WHERE text IS NOT NULL AND text <> ''),
s AS (SELECT doc_id, string_split(CASE WHEN suffix(t, chr(10)) THEN t[1:-2] ELSE t END, chr(10)) AS ls FROM d)
SELECT doc_id, unnest(range(1, len(ls) + 1))::INT AS line_no, unnest(ls) AS line FROM s
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH c AS (SELECT path, w AS word, count(*)::BIGINT AS cnt FROM {_TOKENS_SQL} GROUP BY ALL)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word)::INT AS rank_no, word, cnt
FROM c QUALIFY rank_no <= 10
"""
