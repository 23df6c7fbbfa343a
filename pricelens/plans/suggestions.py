"""Jobs that help with incomplete lists: suggested mappings and items for offers without a code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.matching import match_uncoded_offers as match_offers
from ..operators.suggestions import HEADER_ROWS, suggest_mappings
from . import comparison
from . import reference_sql as R

MATCH_UNCODED_OFFERS_SQL = R.with_ctes(R.OFFERS_CTES, f"""
, described AS (
  SELECT item_key, description, list_distinct(list_filter(
           string_split_regex(lower(description), '{R.WS}+'), lambda w: w <> '')) AS words, count(*) AS n_offers
  FROM offers WHERE description IS NOT NULL GROUP BY item_key, description),
pairs AS (
  SELECT u.description, c.item_key, u.n_offers,
         max(len(list_intersect(u.words, c.words)) / len(list_distinct(u.words || c.words))) AS similarity
  FROM described u JOIN described c ON u.item_key = '' AND c.item_key <> '' AND len(u.words) > 0
   AND len(c.words) BETWEEN 0.8 * len(u.words) AND len(u.words) / 0.8
  GROUP BY ALL)
SELECT description, item_key, similarity, n_offers FROM pairs WHERE similarity >= 0.8
QUALIFY similarity = max(similarity) OVER (PARTITION BY description)""").replace(")\n, described", "),\ndescribed")

_ROLE_WEIGHT = "(SELECT count(*) FROM usable u WHERE {name} <> '' AND {chosen} = {name})".format(
    name=R.strip("lower(cell)"), chosen=R.strip("lower(u.{role}_col)")
)
SUGGEST_LIST_MAPPINGS_SQL = R.with_ctes(R.MAPPED_CTES, f"""
, usable AS (SELECT * FROM layouts WHERE item_pos IS NOT NULL AND price_pos IS NOT NULL AND description_pos IS NOT NULL),
cells AS (
  SELECT source, row_idx, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
  FROM rows WHERE row_idx < {HEADER_ROWS} AND source NOT IN (SELECT source FROM usable)),
names AS (
  SELECT cell, {', '.join(f'{_ROLE_WEIGHT.replace("{role}", role)} AS {role}_n' for role in ('item', 'price', 'description'))}
  FROM (SELECT DISTINCT cell FROM cells WHERE cell IS NOT NULL)),
headers AS (
  SELECT source, row_idx, {', '.join(
      f"arg_max(cell, {role}_n * 100000 - place) FILTER ({role}_n > 0) AS {role}_col" for role in ('item', 'price', 'description'))}
  FROM cells JOIN names USING (cell) GROUP BY source, row_idx),
first AS (
  SELECT DISTINCT ON (source) * FROM headers
  WHERE item_col IS NOT NULL AND price_col IS NOT NULL AND description_col IS NOT NULL ORDER BY source, row_idx)
SELECT s.source, f.row_idx::INTEGER AS header_idx, f.item_col, f.price_col, f.description_col
FROM (SELECT DISTINCT source FROM rows WHERE source NOT IN (SELECT source FROM usable)) s LEFT JOIN first f USING (source)
""").replace(")\n, usable", "),\nusable")


def match_uncoded_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items that offers without a code most likely mean."""
    return match_offers(comparison.normalized_offers(spark, tables_dir))


def suggest_list_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested header row and columns for every list without a working mapping."""
    return suggest_mappings(*comparison.inputs(spark, tables_dir))
