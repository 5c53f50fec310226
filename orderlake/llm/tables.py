"""Intermediate tables of corpus operators, kept where the whole cluster can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.workspace import fresh_folder

#: White space between words, as a character class and as a set of characters.
SPACES = r"[\x20\x09-\x0D]+"
_SPACE_SET = " \t\n\x0b\f\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a Parquet table in the shared folder, so that later steps and retries read them again."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_array(text: Column) -> Column:
    """The words of a text between white space; none for a null text."""
    inner = F.btrim(text, F.lit(_SPACE_SET))
    return F.when(F.length(inner) > 0, F.split(inner, SPACES)).otherwise(F.array().cast("array<string>"))


#: Ids that may be sent to every task: some tens of megabytes as a hash table.
SENT_IDS = 1_000_000


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `doc_id` is among `ids` and the others.

    Up to `SENT_IDS` ids are sent to the tasks that read the rows, so that whole
    texts needn't be shuffled; more of them are joined by key.
    """
    ids = ids.select("doc_id")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi"), docs.join(ids, "doc_id", "left_anti")
