"""TF-IDF and similarity jobs over an ``ebooks`` table.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in SQL over a view named
``ebooks`` and are used by the tests as DuckDB cross-checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import STOP_WORDS
from folio.operators import catalog as cat
from folio.operators import similarity as sim
from folio.operators import sketches
from folio.operators import tfidf as tt
from folio.operators.as_of import as_of_answers, present_answers
from folio.plans.catalog import CATALOG_CTE, CORPUS_CTE, catalog, corpus, ebooks
from folio.sources.tables import check_unique_file_names, read_corpus, read_table, visible_files
from folio.workspace import scratch_path

log = logging.getLogger("folio")

DEFAULT_TARGET = "10.txt"

# ---------------------------------------------------------------- SQL statements of the same results
_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
TERMS_CTE = (
    CORPUS_CTE
    + r""",
bodies AS (
  SELECT file_name,
         regexp_replace(
           regexp_replace(text, '(?is).*?\*{3}[\t\n\x0B\f\r ]*start of.*?\*{3}', ' ', 'g'),
           '(?is)\*{3}[\t\n\x0B\f\r ]*end of.*', ' ') AS body
  FROM corpus
),
tokens AS (
  SELECT file_name, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS term
  FROM (SELECT file_name, regexp_extract_all(lower(body), '[a-z]{2,}') AS toks FROM bodies)
),
terms AS (SELECT * FROM tokens WHERE term NOT IN ("""
    + _STOP_LIST
    + """)),
tf AS (
  SELECT file_name, term, count(*) AS term_count,
         count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS tf
  FROM terms GROUP BY file_name, term
),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM corpus) / (df + 1)) AS idf FROM dfs),
weights AS (SELECT file_name, term, tf * idf AS tfidf FROM tf JOIN idf USING (term)),
norms AS (
  SELECT c.file_name, coalesce(sqrt(s.ss), 0.0) AS norm
  FROM corpus c LEFT JOIN (SELECT file_name, sum(tfidf * tfidf) AS ss FROM weights GROUP BY file_name) s USING (file_name)
)"""
)

STRIP_BOILERPLATE_SQL = f"WITH {TERMS_CTE} SELECT file_name, body FROM bodies"
CONTENT_TOKENS_SQL = f"WITH {TERMS_CTE} SELECT file_name, position, term FROM tokens"
INVERTED_INDEX_SQL = f"""WITH {TERMS_CTE}
SELECT term, file_name, list(position ORDER BY position) AS positions FROM tokens GROUP BY term, file_name"""
CONTENT_TERMS_SQL = f"WITH {TERMS_CTE} SELECT file_name, position, term FROM terms"
TERM_FREQUENCY_SQL = f"WITH {TERMS_CTE} SELECT file_name, term, term_count::BIGINT, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = f"WITH {TERMS_CTE} SELECT term, df FROM dfs"
VOCABULARY_SIZE_SQL = f"WITH {TERMS_CTE} SELECT count(DISTINCT term)::BIGINT AS vocabulary_size FROM terms"
INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {TERMS_CTE} SELECT term, df, idf FROM idf"
TFIDF_WEIGHTS_SQL = f"WITH {TERMS_CTE} SELECT file_name, term, tfidf FROM weights"
DOCUMENT_NORMS_SQL = f"WITH {TERMS_CTE} SELECT file_name, norm FROM norms"
COSINE_TO_TARGET_SQL = f"""WITH {TERMS_CTE},
q AS (SELECT term, tfidf AS w FROM weights WHERE file_name = '10.txt'),
dots AS (SELECT file_name, sum(tfidf * w) AS dot FROM weights JOIN q USING (term) GROUP BY file_name),
tn AS (SELECT norm AS tn FROM norms WHERE file_name = '10.txt')
SELECT n.file_name,
       CASE WHEN n.norm * tn.tn = 0 OR d.dot IS NULL THEN 0.0 ELSE d.dot / (n.norm * tn.tn) END AS similarity
FROM norms n LEFT JOIN dots d USING (file_name), tn
WHERE n.file_name <> '10.txt'"""
SIMILAR_BOOKS_TO_TARGET_SQL = f"""WITH scores AS ({COSINE_TO_TARGET_SQL})
SELECT file_name, similarity FROM scores ORDER BY round(similarity, 6) DESC, file_name LIMIT 5"""
DOCUMENT_STATISTICS_SQL = f"""WITH {TERMS_CTE},
tc AS (SELECT file_name, count(*) AS n_tokens FROM tokens GROUP BY file_name),
mc AS (SELECT file_name, count(*) AS n_terms, count(DISTINCT term) AS n_distinct FROM terms GROUP BY file_name)
SELECT c.file_name, length(c.text)::BIGINT AS n_chars,
       len(string_split_regex(regexp_replace(c.text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n'))::BIGINT AS n_lines,
       coalesce(tc.n_tokens, 0)::BIGINT AS n_tokens, coalesce(mc.n_terms, 0)::BIGINT AS n_terms,
       coalesce(mc.n_distinct, 0)::BIGINT AS n_distinct_terms
FROM corpus c LEFT JOIN tc USING (file_name) LEFT JOIN mc USING (file_name)"""
BOOK_KEYWORDS_SQL = f"""WITH {TERMS_CTE}
SELECT file_name, rank, term, tfidf FROM (
  SELECT file_name, term, tfidf,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY round(tfidf, 6) DESC, term) AS INTEGER) AS rank
  FROM weights) WHERE rank <= 10"""
LANGUAGE_TOP_TERMS_SQL = (
    "WITH "
    + CATALOG_CTE
    + ",\n"
    + TERMS_CTE.split(",\n", 1)[1]
    + """
SELECT language, rank, term, doc_count FROM (
  SELECT language, term, doc_count,
         CAST(row_number() OVER (PARTITION BY language ORDER BY doc_count DESC, term) AS INTEGER) AS rank
  FROM (SELECT c.language, t.term, count(DISTINCT t.file_name)::BIGINT AS doc_count
        FROM catalog c JOIN terms t USING (file_name) WHERE c.language <> '' GROUP BY c.language, t.term))
WHERE rank <= 10"""
)
TERM_YEARLY_DOCUMENT_FREQUENCY_SQL = (
    "WITH "
    + CATALOG_CTE
    + ",\n"
    + TERMS_CTE.split(",\n", 1)[1]
    + """
SELECT t.release_year, t.term, t.doc_count, y.year_books FROM
  (SELECT c.release_year, tm.term, count(DISTINCT tm.file_name)::BIGINT AS doc_count
   FROM catalog c JOIN terms tm USING (file_name) WHERE c.release_year IS NOT NULL GROUP BY 1, 2) t
  JOIN (SELECT release_year, count(*)::BIGINT AS year_books FROM catalog WHERE release_year IS NOT NULL GROUP BY 1) y
  USING (release_year)"""
)
SIMILARITY_REQUEST_VALIDATION_SQL = f"""WITH {CORPUS_CTE}
SELECT r.request_id, r.target_file,
       CASE WHEN c.file_name IS NULL THEN 'unknown_target' ELSE 'bad_k' END AS reason
FROM similarity_requests r LEFT JOIN (SELECT file_name FROM corpus) c ON r.target_file = c.file_name
WHERE c.file_name IS NULL OR (r.k IS NOT NULL AND r.k < 1)"""
SIMILARITY_REQUEST_ANSWERS_SQL = f"""WITH {TERMS_CTE},
valid AS (
  SELECT r.request_id, r.target_file AS target, coalesce(r.k, 5) AS k
  FROM similarity_requests r SEMI JOIN corpus c ON r.target_file = c.file_name
  WHERE coalesce(r.k, 5) >= 1
),
targets AS (SELECT DISTINCT target FROM valid),
q AS (SELECT t.target, w.term, w.tfidf AS qw FROM targets t JOIN weights w ON w.file_name = t.target),
dots AS (
  SELECT q.target, w.file_name, sum(w.tfidf * q.qw) AS dot
  FROM q JOIN weights w USING (term) GROUP BY q.target, w.file_name
),
scores AS (
  SELECT t.target, n.file_name,
         CASE WHEN d.dot IS NULL OR n.norm * tn.norm = 0 THEN 0.0 ELSE d.dot / (n.norm * tn.norm) END AS similarity
  FROM targets t JOIN norms tn ON tn.file_name = t.target
  CROSS JOIN norms n
  LEFT JOIN dots d ON d.target = t.target AND d.file_name = n.file_name
  WHERE n.file_name <> t.target
),
ranked AS (
  SELECT target, file_name, similarity,
         row_number() OVER (PARTITION BY target ORDER BY round(similarity, 6) DESC, file_name) AS rank
  FROM scores
)
SELECT v.request_id, CAST(r.rank AS INTEGER) AS rank, r.file_name, r.similarity
FROM valid v JOIN ranked r ON r.target = v.target AND r.rank <= v.k"""
AS_OF_SIMILARITY_ANSWERS_SQL = f"""WITH {TERMS_CTE},
arrivals AS (SELECT DISTINCT file_name, ingested_at FROM ebooks SEMI JOIN corpus USING (file_name)),
asked AS (
  SELECT r.request_id, r.target_file AS target, coalesce(r.k, 5) AS k, r.requested_at
  FROM similarity_requests r JOIN arrivals a ON a.file_name = r.target_file AND a.ingested_at <= r.requested_at
  WHERE coalesce(r.k, 5) >= 1
),
present AS (
  SELECT q.request_id, q.target, a.file_name, count(*) OVER (PARTITION BY q.request_id) AS n
  FROM asked q JOIN arrivals a ON a.ingested_at <= q.requested_at
),
then_idf AS (
  SELECT p.request_id, t.term, ln(any_value(p.n) / (count(*) + 1)) AS idf
  FROM present p JOIN tf t USING (file_name) GROUP BY p.request_id, t.term
),
then_weights AS (
  SELECT p.request_id, p.target, p.file_name, t.term, t.tf * i.idf AS w
  FROM present p JOIN tf t USING (file_name) JOIN then_idf i ON i.request_id = p.request_id AND i.term = t.term
),
then_norms AS (SELECT request_id, file_name, sqrt(sum(w * w)) AS norm FROM then_weights GROUP BY request_id, file_name),
then_dots AS (
  SELECT d.request_id, d.file_name, sum(d.w * q.w) AS dot
  FROM then_weights d JOIN then_weights q ON q.request_id = d.request_id AND q.file_name = d.target AND q.term = d.term
  GROUP BY d.request_id, d.file_name
),
scores AS (
  SELECT p.request_id, p.file_name,
         CASE WHEN d.dot IS NULL OR n.norm * tn.norm = 0 THEN 0.0 ELSE d.dot / (n.norm * tn.norm) END AS similarity
  FROM present p
  LEFT JOIN then_dots d ON d.request_id = p.request_id AND d.file_name = p.file_name
  LEFT JOIN then_norms n ON n.request_id = p.request_id AND n.file_name = p.file_name
  LEFT JOIN then_norms tn ON tn.request_id = p.request_id AND tn.file_name = p.target
  WHERE p.file_name <> p.target
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 6) DESC, file_name) AS rank FROM scores
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, file_name, similarity FROM ranked JOIN asked USING (request_id) WHERE rank <= k"""
DUPLICATE_BOOK_BODIES_SQL = f"""WITH {TERMS_CTE},
norm AS (
  SELECT file_name,
         regexp_replace(regexp_replace(regexp_replace(body, '\\r\\n|\\r', '\n', 'g'),
                        '^[\\s\\x0B]+', ''), '[\\s\\x0B]+$', '') AS b
  FROM bodies
),
groups AS (SELECT b, min(file_name) AS group_file, count(*) AS n FROM norm WHERE b <> '' GROUP BY b)
SELECT file_name, group_file FROM norm JOIN groups USING (b) WHERE n > 1"""


# ---------------------------------------------------------------- building blocks
def _model(spark: SparkSession, data_dir: str, reuse: bool = False):
    return corpus_model(corpus(spark, data_dir), reuse)


def corpus_model(docs: DataFrame, reuse: bool = False):
    """Corpus, tf, idf, weights and norms.  With ``reuse`` the term
    frequencies are kept in executor memory (spilling to disk), because the
    job reads them for several results."""
    model = tt.tfidf_model(docs, persist=reuse)
    model["corpus"] = docs
    model["norms"] = tt.document_norms(model["weights"], docs)
    return model


# ---------------------------------------------------------------- queries
def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.strip_boilerplate(corpus(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.content_tokens(tt.strip_boilerplate(corpus(spark, data_dir)))


def inverted_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write where each word occurs in each book, and return the written table.

    The files are sorted by term, so a filter on ``term`` reads only the parts
    that can hold it.
    """
    out = output_dir or scratch_path(spark, "inverted-index")
    index = tt.inverted_index(tt.token_lists(tt.strip_boilerplate(corpus(spark, data_dir))))
    index.repartitionByRange("term", "file_name").sortWithinPartitions("term", "file_name").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def content_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.content_terms(corpus(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.term_frequency(tt.term_lists(corpus(spark, data_dir)))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.document_frequency(term_frequency(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_frequency(spark, data_dir).agg(F.count("*").alias("vocabulary_size"))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus(spark, data_dir)
    return tt.inverse_document_frequency(tt.document_frequency(tt.term_frequency(tt.term_lists(docs))), docs)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir)["weights"]


def document_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir)["norms"]


def document_vectors(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every document's TF-IDF vector and norm as one row and return
    the written table."""
    out = output_dir or scratch_path(spark, "document-vectors")
    m = _model(spark, data_dir)
    tt.document_vectors(m["weights"], m["corpus"]).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.document_statistics(corpus(spark, data_dir))


def cosine_to_target(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    m = _model(spark, data_dir)
    sim.require_document(m["corpus"], target)
    return sim.cosine_to_target(m["weights"], m["norms"], target)


def similar_books_to_target(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET, k: int = 5) -> DataFrame:
    """Whole TF-IDF job: the ``k`` documents most cosine-similar to
    ``target``; logs the document count and vocabulary size."""
    return most_similar_books(ebooks(spark, data_dir), target, k)


def most_similar_books(listing: DataFrame, target: str = DEFAULT_TARGET, k: int = 5) -> DataFrame:
    """``similar_books_to_target`` for any listing with ``path, file_name,
    text``."""
    n_docs = check_unique_file_names(listing)
    m = corpus_model(read_corpus(listing), reuse=True)
    sim.require_document(m["corpus"], target)
    log.info("documents: %d, vocabulary: %d", n_docs, m["idf"].count())
    return sim.top_similar(sim.cosine_to_target(m["weights"], m["norms"], target), k)


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sim.top_terms(_model(spark, data_dir)["weights"], k)


def language_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms in most documents of each declared language."""
    from pyspark.sql import Window

    docs = corpus(spark, data_dir)
    langs = cat.extract_metadata(docs).where(F.col("language") != "").select("file_name", "language")
    doc_terms = tt.term_frequency(tt.term_lists(docs)).select("file_name", "term")
    counts = doc_terms.join(langs, "file_name").groupBy("language", "term").agg(F.count("*").alias("doc_count"))
    order = Window.partitionBy("language").orderBy(F.desc("doc_count"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("language", F.col("rank").cast("int").alias("rank"), "term", "doc_count")
    )


def term_yearly_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per (release year, term), with the year's document count."""
    docs = corpus(spark, data_dir)
    years = cat.extract_metadata(docs).where(F.col("release_year").isNotNull()).select("file_name", "release_year")
    doc_terms = tt.term_frequency(tt.term_lists(docs)).select("file_name", "term")
    counts = doc_terms.join(years, "file_name").groupBy("release_year", "term").agg(F.count("*").alias("doc_count"))
    year_books = years.groupBy("release_year").agg(F.count("*").alias("year_books"))
    return counts.join(year_books, "release_year").select("release_year", "term", "doc_count", "year_books")


def similarity_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "similarity_requests")
    return sim.request_validation(requests, corpus(spark, data_dir))


def similarity_request_answers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer every queued request; invalid ones are written to a
    quarantine table (``<output_dir>/quarantine``) with their reason."""
    out = output_dir or scratch_path(spark, "request-answers")
    requests = read_table(spark, data_dir, "similarity_requests")
    files = visible_files(ebooks(spark, data_dir), ("file_name",))
    sim.request_validation(requests, files).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return present_answers(term_frequency(spark, data_dir), files, requests)


def as_of_similarity_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every queued request from the books that had arrived when it was
    made, with the document frequencies of that moment."""
    files = visible_files(ebooks(spark, data_dir), ("file_name", "ingested_at"))
    requests = read_table(spark, data_dir, "similarity_requests")
    return as_of_answers(term_frequency(spark, data_dir), files, requests)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(content_terms(spark, data_dir), "term", "vocabulary_size_estimate")


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = tt.document_statistics(corpus(spark, data_dir))
    return sketches.approx_quantiles(stats, "n_tokens")


def duplicate_book_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose normalized body equals another's, with the smallest
    file name of the group."""
    from folio.operators.duplicates import duplicate_bodies

    return duplicate_bodies(tt.strip_boilerplate(corpus(spark, data_dir)))
