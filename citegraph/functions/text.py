"""Text vectorisation stages: tokens, stop-word removal and hashed term counts.

The stages are MLlib feature transformers, which run inside the JVM:

* ``Tokenizer`` lower-cases and splits at every single white-space
  character; an empty token stays between two adjacent separators and
  trailing empty tokens are dropped, so ``''`` gives ``['']``, ``' '`` gives
  ``[]`` and ``'A  b '`` gives ``['a', '', 'b']``;
* ``StopWordsRemover`` drops Spark's default 181-word English stop list,
  ignoring case;
* ``HashingTF`` counts terms per MurmurHash3 (x86_32, seed 42) bucket of
  the term's UTF-8 bytes, so colliding terms add up.

Null text is read as ``''`` before tokenising, as the jobs always did.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 1000


def fill_missing_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace null text with '' in ``cols``, as tokenising expects."""
    return df.na.fill("", cols)


def tokenize(df: DataFrame, input_col: str, output_col: str, drop_empty_tokens: bool = False) -> DataFrame:
    """Add ``output_col``: the tokens of ``input_col`` (null read as '').

    ``drop_empty_tokens`` removes the empty tokens that doubled or leading
    white space and missing text produce; by default they are kept, so two
    papers with missing text share the empty token.
    """
    filled = f"__{output_col}_text"
    staged = df.withColumn(filled, F.coalesce(F.col(input_col), F.lit("")))
    out = Tokenizer(inputCol=filled, outputCol=output_col).transform(staged).drop(filled)
    if drop_empty_tokens:
        out = out.withColumn(output_col, F.filter(F.col(output_col), lambda t: t != ""))
    return out


def remove_stop_words(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the tokens of ``input_col`` without English stop words."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col).transform(df)


def hashed_counts(
    df: DataFrame, input_col: str, output_col: str, num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Add ``output_col`` as a struct of parallel ``indices`` and ``counts`` arrays.

    The sparse ``HashingTF`` vector is unwrapped into plain arrays so that the
    rest of the job can stay in SQL expressions. Indices come sorted.
    """
    vec = f"__{output_col}_vec"
    hashed = HashingTF(inputCol=input_col, outputCol=vec, numFeatures=num_features).transform(df)
    raw = F.unwrap_udt(F.col(vec))
    return hashed.withColumn(
        output_col,
        F.struct(raw["indices"].alias("indices"), raw["values"].alias("counts")),
    ).drop(vec)
