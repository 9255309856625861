"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from clinspark.session import shared_dir

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"


def materialise(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder, so later steps reread it.

    The files are replicated like any other file of that folder, so a lost executor
    costs no recomputation of what lies before.
    """
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def with_row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name, which no other column has.

    Ids may be NULL or repeated, so joins use this number. It follows from id and text: rows alike
    in both share it, and are treated alike.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(id_col, text_col)), name


def by_size(batch: pd.DataFrame, text_col: str, chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows of about ``chars`` characters, so memory does not follow its row count."""
    if len(batch):
        ends = batch[text_col].str.len().fillna(0).cumsum().to_numpy(dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // chars)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.iloc[start:end]


def split_words(text: Column) -> Column:
    """The blank-separated words of ``text`` in order; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))
