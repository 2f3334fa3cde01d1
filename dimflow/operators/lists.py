"""Comma-separated attribute lists: dictionaries, key arrays and bridges.

Two matching rules link a list text to dictionary members:

* ``substring``: a member matches when its name occurs anywhere in the text,
  so ``Niger`` also matches ``Nigeria`` and the empty member matches every
  non-NULL text.  Instead of a nested loop over films x members, the distinct
  comma pieces of all texts are expanded into their substrings (only at the
  lengths member names have) and equi-joined with the member names.  A name without
  commas occurs in a text exactly when it occurs in one of its pieces, so the
  result is exact and every step is a hash join or aggregation.
* ``token``: a member matches when it equals a trimmed, non-empty member of the
  list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.lists import split_members, split_pieces, split_tokens, substrings_of_lengths
from dimflow.operators.joins import join_dictionary, join_small, spread
from dimflow.operators.keys import build_dictionary
from dimflow.session import checkpoint_root


def list_dictionary(rows: DataFrame, text_col: str, key: str, name: str, sep: str = ",", known: DataFrame | None = None) -> DataFrame:
    """Distinct trimmed members of every list text, keyed as in ``build_dictionary``."""
    members = rows.select(F.explode(split_members(F.col(text_col), sep)).alias("_m"))
    return build_dictionary(members, "_m", key, name, known)


def _gathered(rows: DataFrame, id_col: str, text_col: str, keys: DataFrame, out: Column) -> DataFrame:
    """Per id, ``out`` over the ``_keys`` that its rows' texts have in ``keys``; only ids and keys are shuffled."""
    checkpoint_root(rows.sparkSession)
    # Checkpointed once: the size check and the join then read the same table.
    keys = keys.checkpoint(eager=True)
    # Dealt over all shuffle partitions, since the arrays take far more memory than their shuffled bytes.
    return spread(join_small(rows, keys, [text_col]).select(id_col, "_keys"), id_col).groupBy(id_col).agg(out)


def substring_map(rows: DataFrame, id_col: str, text_col: str, dim: DataFrame, key: str, name: str,
                  out_col: str, sep: str = ",") -> DataFrame:
    """Per id (NULL ids one group): member keys whose name occurs in the text.

    A member's key appears once per row of the id whose text contains it,
    ascending.  Ids with no match give no row.  Films share few list texts, so
    each distinct text is matched once.
    """
    rows = rows.where(F.col(text_col).isNotNull()).select(id_col, text_col)
    texts = rows.select(text_col).distinct()
    checkpoint_root(rows.sparkSession)
    members = dim.select(key, name)
    named = members.where(F.char_length(name) > 0)
    # The distinct name lengths: at most the declared text length, a bounded list.
    lengths = [r[0] for r in named.select(F.char_length(name)).distinct().collect()]
    matched = None
    if lengths:
        pieces = texts.select(text_col, F.explode(F.array_distinct(split_pieces(F.col(text_col), sep))).alias("_piece"))
        subs = (
            pieces.select("_piece").distinct()
            .select("_piece", F.explode(substrings_of_lengths(F.col("_piece"), lengths)).alias(name))
        )
        # Checkpointed once: the size check and the join then read the same small table.
        pairs = join_dictionary(subs, named, name, name, how="inner").select("_piece", key).checkpoint(eager=True)
        # Few pieces (for example "USA") stand in most texts: the piece-to-member
        # pairs are broadcast when small, else hot pieces are salted.
        matched = join_small(pieces, pairs, ["_piece"], "inner").select(text_col, key)
    # The empty member (at most one: names are distinct) occurs in every text;
    # its key is one value, added as a literal rather than joined.
    empty = members.where(F.col(name) == F.lit("")).select(key).limit(1).collect()
    if empty:
        whole = texts.select(text_col, F.lit(empty[0][0]).cast("bigint").alias(key))
        matched = whole if matched is None else matched.unionByName(whole)
    if matched is None:
        return rows.sparkSession.createDataFrame([], f"{id_col} string, {out_col} array<bigint>")
    keys = matched.groupBy(text_col).agg(F.collect_set(key).alias("_keys"))
    return _gathered(rows, id_col, text_col, keys, F.sort_array(F.flatten(F.collect_list("_keys"))).alias(out_col))


def token_map(rows: DataFrame, id_col: str, text_col: str, dim: DataFrame, key: str, name: str,
              out_col: str, sep: str = ",") -> DataFrame:
    """Per non-NULL id: distinct member keys equal to a whole trimmed token, ascending."""
    rows = rows.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col)
    tokens = rows.select(text_col).distinct().select(text_col, F.explode(split_tokens(F.col(text_col), sep)).alias("_tok"))
    hits = join_dictionary(tokens, dim.select(key, name), "_tok", name, how="inner")
    keys = hits.groupBy(text_col).agg(F.collect_set(key).alias("_keys"))
    distinct = F.array_distinct(F.flatten(F.collect_list("_keys")))
    return _gathered(rows, id_col, text_col, keys, F.sort_array(distinct).alias(out_col))


def decode_ids(rows: DataFrame, id_col: str, ids_col: str, dim: DataFrame, key: str, name: str) -> DataFrame:
    """One row per element of the key array, with the member's name; NULL arrays give none."""
    exploded = rows.select(id_col, F.explode(F.col(ids_col)).alias(key))
    return join_dictionary(exploded, dim.select(key, name), key, key, how="inner")


def bridge(rows: DataFrame, id_col: str, ids_col: str, dim: DataFrame, key: str, name: str,
           out_id: str = "movie_id") -> DataFrame:
    """Distinct (id, member key, member name) rows for non-NULL ids."""
    present = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias(out_id), F.array_distinct(F.col(ids_col)).alias(ids_col)
    )
    return decode_ids(present, out_id, ids_col, dim, key, name).select(out_id, key, name).distinct()
