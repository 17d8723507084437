"""Author influence graph jobs over an ``ebooks`` table.

Authors are the exact header strings of valid books (an author and a
release year).  Each public function takes ``(spark, data_dir)`` and
returns a DataFrame; the ``*_SQL`` constants are DuckDB cross-checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import content_tokens, strip_boilerplate
from folio.operators import catalog as cat
from folio.operators import graph, quotations
from folio.plans.catalog import CATALOG_CTE, CORPUS_CTE, catalog, ebooks
from folio.plans.tfidf import TERMS_CTE
from folio.sources.tables import check_unique_file_names, is_visible
from folio.workspace import checkpoint_every

log = logging.getLogger("folio")

DEFAULT_WINDOW = 5
DEFAULT_SOURCE = "Anonymous"

# ---------------------------------------------------------------- SQL statements of the same results
EDGES_CTE = (
    CATALOG_CTE
    + """,
author_years AS (
  SELECT DISTINCT author, release_year FROM catalog WHERE author <> '' AND release_year IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.author AS author1, b.author AS author2
  FROM author_years a JOIN author_years b
    ON b.release_year > a.release_year AND b.release_year <= a.release_year + 5 AND a.author <> b.author
),
deg AS (
  SELECT author, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree, (sum(i) + sum(o))::BIGINT AS total_degree
  FROM (SELECT author2 AS author, 1 AS i, 0 AS o FROM edges UNION ALL SELECT author1, 0, 1 FROM edges)
  GROUP BY author
)"""
)

AUTHOR_ACTIVE_YEARS_SQL = f"WITH {EDGES_CTE} SELECT author, release_year FROM author_years"
INFLUENCE_EDGES_SQL = f"WITH {EDGES_CTE} SELECT author1, author2 FROM edges"
AUTHOR_OUT_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT author1 AS author, count(*)::BIGINT AS out_degree FROM edges GROUP BY 1"
AUTHOR_IN_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT author2 AS author, count(*)::BIGINT AS in_degree FROM edges GROUP BY 1"
AUTHOR_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT author, in_degree, out_degree, total_degree FROM deg"
TOP_AUTHORS_IN_DEGREE_SQL = (
    f'WITH {EDGES_CTE} SELECT author, in_degree FROM deg WHERE in_degree > 0 '
    'ORDER BY in_degree DESC, author COLLATE "C" LIMIT 5'
)
TOP_AUTHORS_OUT_DEGREE_SQL = (
    f'WITH {EDGES_CTE} SELECT author, out_degree FROM deg WHERE out_degree > 0 '
    'ORDER BY out_degree DESC, author COLLATE "C" LIMIT 5'
)
AUTHOR_INFLUENCE_REPORT_SQL = (
    f'WITH {EDGES_CTE} SELECT author, in_degree, out_degree, total_degree FROM deg WHERE total_degree > 0 '
    'ORDER BY total_degree DESC, author COLLATE "C" LIMIT 10'
)
RECIPROCAL_INFLUENCE_PAIRS_SQL = f"""WITH {EDGES_CTE}
SELECT e.author1 AS author_a, e.author2 AS author_b FROM edges e
JOIN edges r ON r.author1 = e.author2 AND r.author2 = e.author1
WHERE e.author1 < e.author2"""
INFLUENCE_EDGE_COUNTS_BY_WINDOW_SQL = f"""WITH {EDGES_CTE},
w AS (SELECT CAST(range AS INTEGER) AS win FROM range(1, 11)),
e AS (
  SELECT DISTINCT w.win, a.author AS author1, b.author AS author2
  FROM w, author_years a JOIN author_years b
    ON b.release_year > a.release_year AND b.release_year <= a.release_year + 10 AND a.author <> b.author
  WHERE b.release_year <= a.release_year + w.win
),
ec AS (SELECT win, count(*)::BIGINT AS edges FROM e GROUP BY win),
ac AS (SELECT win, count(DISTINCT a)::BIGINT AS authors
       FROM (SELECT win, author1 AS a FROM e UNION ALL SELECT win, author2 FROM e) GROUP BY win)
SELECT w.win AS "window", coalesce(ec.edges, 0)::BIGINT AS edges, coalesce(ac.authors, 0)::BIGINT AS authors
FROM w LEFT JOIN ec USING (win) LEFT JOIN ac USING (win)"""
AUTHOR_QUOTATION_NETWORK_SQL = f"""WITH {CATALOG_CTE}, {TERMS_CTE.split(f"{CORPUS_CTE},", 1)[1]},
words AS (
  SELECT author, release_year, regexp_extract_all(lower(body), '[a-z]{{2,}}') AS w
  FROM bodies JOIN catalog USING (file_name) WHERE author <> '' AND release_year IS NOT NULL
),
runs AS (
  SELECT author, release_year, unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, len(w) - 8)]) AS passage FROM words
)
SELECT a.author AS author1, b.author AS author2, count(DISTINCT passage)::BIGINT AS passages
FROM (SELECT DISTINCT * FROM runs) a JOIN (SELECT DISTINCT * FROM runs) b USING (passage)
WHERE a.author <> b.author AND a.release_year < b.release_year GROUP BY 1, 2"""
TWO_HOP_INFLUENCE_REACH_SQL = f"""WITH {EDGES_CTE},
reach AS (
  SELECT author1, author2 FROM edges
  UNION
  SELECT a.author1, b.author2 FROM edges a JOIN edges b ON a.author2 = b.author1 WHERE a.author1 <> b.author2
)
SELECT o.author, o.reach_1, r.reach_2 FROM
  (SELECT author1 AS author, count(*)::BIGINT AS reach_1 FROM edges GROUP BY 1) o
  JOIN (SELECT author1 AS author, count(*)::BIGINT AS reach_2 FROM reach GROUP BY 1) r USING (author)"""
INFLUENCE_HOP_DISTANCE_SQL = f"""WITH RECURSIVE {EDGES_CTE},
bfs(author, hops) AS (
  SELECT author2, 1 FROM edges WHERE author1 = 'Anonymous'
  UNION
  SELECT e.author2, b.hops + 1 FROM bfs b JOIN edges e ON e.author1 = b.author WHERE b.hops < 50
)
SELECT author, CAST(min(hops) AS INTEGER) AS hops FROM bfs WHERE author <> 'Anonymous' GROUP BY author"""


# ---------------------------------------------------------------- building blocks
def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.valid_author_books(catalog(spark, data_dir))


def _years(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.author_years(_valid(spark, data_dir))


# ---------------------------------------------------------------- queries
def author_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _years(spark, data_dir)


def influence_edges(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return graph.influence_edges(_years(spark, data_dir), window)


def author_degrees(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW) -> DataFrame:
    return graph.degrees(_years(spark, data_dir), window)


def author_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_degrees(spark, data_dir).where("out_degree > 0").select("author", "out_degree")


def author_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_degrees(spark, data_dir).where("in_degree > 0").select("author", "in_degree")


def top_authors_in_degree(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return graph.top_authors(author_in_degree(spark, data_dir), "in_degree", k)


def top_authors_out_degree(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return graph.top_authors(author_out_degree(spark, data_dir), "out_degree", k)


def author_influence_report(spark: SparkSession, data_dir: str, window: int = DEFAULT_WINDOW, k: int = 10) -> DataFrame:
    """Whole influence job: logs the number of valid books and the top
    authors by in- and out-degree, returns the top ``k`` by total degree."""
    return report_influence(ebooks(spark, data_dir), window, k)


def report_influence(listing: DataFrame, window: int = DEFAULT_WINDOW, k: int = 10) -> DataFrame:
    """``author_influence_report`` for any listing with ``path, file_name,
    text``."""
    check_unique_file_names(listing)
    valid = cat.valid_author_books(cat.listing_catalog(listing))
    valid = checkpoint_every(valid, 0)
    log.info("valid books: %d", valid.count())
    degrees = checkpoint_every(graph.degrees(graph.author_years(valid), window), 0)
    for by in ("in_degree", "out_degree"):
        top = graph.top_authors(degrees.select("author", by), by, 5).collect()
        log.info("top authors by %s: %s", by, [(r[0], r[1]) for r in top])
    return graph.top_authors(degrees, "total_degree", k)


def author_quotation_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """``author1, author2, passages``: ten-word passages of an author's books
    that later books of another author repeat.

    Repeated listings of a book change nothing, so they need no removal and
    the texts are never shuffled.
    """
    files = ebooks(spark, data_dir).where(is_visible())
    books = cat.extract_metadata(files, keep=("text",)).where((F.col("author") != "") & F.col("release_year").isNotNull())
    tokens = content_tokens(strip_boilerplate(F.col("text"))).alias("tokens")
    return quotations.quotation_counts(quotations.passages(books.select("author", "release_year", tokens)))


def reciprocal_influence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reciprocal_pairs(_years(spark, data_dir))


def influence_edge_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edge_counts_by_window(_years(spark, data_dir), 10)


def two_hop_influence_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.two_hop_reach(_years(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(_years(spark, data_dir))


def influence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.weak_components(_years(spark, data_dir))


def influence_hop_distance(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    return graph.hop_distance(_years(spark, data_dir), source)
