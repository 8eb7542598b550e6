"""Shared helpers for document DataFrames, which have an integer ``doc_id`` column and a ``text`` column."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json, translate

from lapforge.operators.groups import split_by_group_size
from lapforge.operators.joins import materialize_lookup


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    The check for duplicates shuffles only the ids.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    unique, duplicates = split_by_group_size(
        valid_docs.select("doc_id", struct("*").alias("row")), ["doc_id"], 1
    )
    if duplicates is None:
        return valid_docs
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return unique.unionByName(deduplicated).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``."""
    return docs.select(col("doc_id").cast("long"), "text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_docs``, preserving the input schema."""
    return docs.join(
        materialize_lookup(excluded_docs.select("doc_id")).rows, "doc_id", "left_anti"
    ).to(docs.schema)


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
