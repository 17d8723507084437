"""Content tokens, term statistics and TF-IDF weights.

Pipeline: corpus -> bodies (boilerplate stripped) -> content tokens (runs of
two or more ASCII letters) -> terms (stop words removed) -> term frequency
-> document frequency and IDF -> weights -> norms.

Each document's tokens are counted and indexed within its own row, so a task
holds one document's tokens at a time and nothing is shuffled for it.  Only
term-keyed steps (document frequency, the weight join) shuffle, with map-side
partial aggregation first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.text import CONTENT_TOKEN_PATTERN, STOP_WORDS, content_tokens as _token_array
from folio.functions.text import split_lines, strip_boilerplate as _strip


def strip_boilerplate(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """``file_name, body``: each text without its header and footer."""
    return corpus.select("file_name", _strip(F.col(text_col)).alias("body"))


def token_lists(bodies: DataFrame, pattern: str = CONTENT_TOKEN_PATTERN) -> DataFrame:
    """``file_name, tokens``: the tokens of each document in order."""
    return bodies.select("file_name", _token_array(F.col("body"), pattern).alias("tokens"))


def content_tokens(bodies: DataFrame, pattern: str = CONTENT_TOKEN_PATTERN) -> DataFrame:
    """``file_name, position, term``: one row per token occurrence."""
    return token_lists(bodies, pattern).select("file_name", F.posexplode("tokens").alias("position", "term")).select(
        "file_name", F.col("position").cast("int").alias("position"), "term"
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _runs(values: Column, term: Callable[[Column], Column], row: Callable[[Column, Column, Column], Column]) -> Column:
    """``row(sorted values, start, length)`` for each term, where ``term`` reads
    the term of a value."""

    def of_sorted(ordered: Column) -> Column:
        places = F.transform(ordered, lambda _, i: i)
        starts = F.filter(places, lambda i: (i == 0) | (term(F.get(ordered, i)) != term(F.get(ordered, i - 1))))
        return _once(
            starts,
            lambda at: F.transform(at, lambda start, k: row(ordered, start, F.coalesce(F.get(at, k + 1), F.size(ordered)) - start)),
        )

    return _once(F.sort_array(values), of_sorted)


def inverted_index(tokens: DataFrame) -> DataFrame:
    """``term, file_name, positions``: the ascending positions of each term in
    each document of ``token_lists``."""
    placed = F.transform("tokens", lambda token, i: F.struct(token.alias("term"), i.alias("position")))
    found = _runs(
        placed,
        lambda value: value["term"],
        lambda ordered, start, length: F.struct(
            F.get(ordered, start)["term"].alias("term"),
            F.transform(F.slice(ordered, start + 1, length), lambda value: value["position"]).alias("positions"),
        ),
    )
    return tokens.select("file_name", F.explode(found).alias("found")).select("found.term", "file_name", "found.positions")


def remove_stop_words(tokens: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Tokens without stop words; every other occurrence is kept."""
    return tokens.where(~F.col("term").isin(list(stop_words)))


def content_terms(corpus: DataFrame, pattern: str = CONTENT_TOKEN_PATTERN, stop_words=STOP_WORDS) -> DataFrame:
    """The terms of every document: stripped, tokenized, stop words removed."""
    return remove_stop_words(content_tokens(strip_boilerplate(corpus), pattern), stop_words)


def term_lists(corpus: DataFrame, pattern: str = CONTENT_TOKEN_PATTERN, stop_words=STOP_WORDS) -> DataFrame:
    """``file_name, terms``: ``content_terms`` with one row per document."""
    tokens = token_lists(strip_boilerplate(corpus), pattern)
    return tokens.select("file_name", F.filter("tokens", lambda t: ~t.isin(list(stop_words))).alias("terms"))


def term_frequency(terms: DataFrame) -> DataFrame:
    """``file_name, term, term_count, tf`` with tf relative to the document's
    total number of terms, from ``term_lists``.  Documents without terms have
    no rows."""
    counted = _runs(
        F.col("terms"),
        lambda term: term,
        lambda ordered, start, length: F.struct(
            F.get(ordered, start).alias("term"), length.cast("long").alias("term_count"), (length / F.size(ordered)).alias("tf")
        ),
    )
    return terms.select("file_name", F.inline(counted))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: number of documents containing each term."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def inverse_document_frequency(df: DataFrame, corpus: DataFrame) -> DataFrame:
    """``term, df, idf`` with idf = ln(N / (df + 1)) and N the number of
    corpus documents, empty ones included.  Not clamped: it is 0 at
    df = N - 1 and negative at df = N.

    N is a scalar subquery, evaluated once and shipped to every task.
    """
    n = corpus.agg(F.count("*").cast("double")).scalar()
    return df.select("term", "df", F.log(n / (F.col("df") + 1)).alias("idf"))


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``file_name, term, tfidf`` = tf x idf, not normalised.

    The vocabulary side is broadcast by adaptive execution when its measured
    size allows, otherwise the join is a sort-merge join whose skewed
    (frequent-term) partitions adaptive execution splits.
    """
    return tf.join(idf.select("term", "idf"), "term").select(
        "file_name", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def document_norms(weights: DataFrame, corpus: DataFrame) -> DataFrame:
    """``file_name, norm``: Euclidean length of each document's weight
    vector; 0.0 for a document without terms."""
    sums = weights.groupBy("file_name").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    return corpus.select("file_name").join(sums, "file_name", "left").select(
        "file_name", F.coalesce("norm", F.lit(0.0)).alias("norm")
    )


def document_vectors(weights: DataFrame, corpus: DataFrame) -> DataFrame:
    """``file_name, vector, norm``: each document's weights as one map, with
    its norm; an empty map for a document without terms."""
    vectors = weights.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tfidf"))).alias("vector"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"),
    )
    empty = F.create_map().cast("map<string,double>")
    return corpus.select("file_name").join(vectors, "file_name", "left").select(
        "file_name",
        F.coalesce("vector", empty).alias("vector"),
        F.coalesce("norm", F.lit(0.0)).alias("norm"),
    )


def tfidf_model(corpus: DataFrame, persist: bool = False):
    """Terms, tf, idf and weights of a corpus, as a dict of DataFrames.

    With ``persist`` the term frequencies are kept (memory, then disk) for
    callers that read them more than once.
    """
    terms = content_terms(corpus)
    tf = term_frequency(term_lists(corpus))
    if persist:
        tf = tf.persist(StorageLevel.MEMORY_AND_DISK)
    idf = inverse_document_frequency(document_frequency(tf), corpus)
    weights = tfidf_weights(tf, idf)
    return {"terms": terms, "tf": tf, "idf": idf, "weights": weights}


def document_statistics(corpus: DataFrame) -> DataFrame:
    """``file_name, n_chars, n_lines, n_tokens, n_terms, n_distinct_terms``
    for every corpus document, zeros for documents without tokens.

    Computed per row from the token array, so no shuffle is needed.
    """
    tokens = _token_array(_strip(F.col("text")))
    terms = F.filter(tokens, lambda t: ~t.isin(list(STOP_WORDS)))
    return corpus.select(
        "file_name",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.size(split_lines(F.col("text"))).cast("bigint").alias("n_lines"),
        F.size(tokens).cast("bigint").alias("n_tokens"),
        F.size(terms).cast("bigint").alias("n_terms"),
        F.size(F.array_distinct(terms)).cast("bigint").alias("n_distinct_terms"),
    )
