"""Token counts of texts, remembered by digest.

A text's count depends on nothing but the text and the tokenizer, so counts are
stored under the digests of both. Only different texts that the store lacks are encoded;
their counts are added to it. Tokenizers that treat every word by itself encode each word once per task.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from citegraph.llm.word_arrays import chunks, split_words

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
# Split patterns that drop white space, never match across it and do not look at what lies beyond a match.
WORD_PATTERNS = [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]
# Normalizers that change characters without regard to others beyond white space.
WORD_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORDS_HELD = 1 << 20


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The definition of a tokenizer, a JSON file that Spark or the local disk holds."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", True).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def takes_words_alone(definition: str) -> bool:
    """Whether a text surely has as many tokens as its words, parted at white space, have one by one."""
    parts = json.loads(definition)
    normalizer, splitter = parts.get("normalizer") or {}, parts.get("pre_tokenizer") or {}
    steps = normalizer.get("normalizers", [normalizer] if normalizer else [])
    first, *others = splitter.get("pretokenizers") or [splitter]
    return (
        all(step in WORD_NORMALIZERS for step in steps)
        and first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
        and first.get("pattern", {}).get("Regex") in WORD_PATTERNS
        and all(other.get("type") == "ByteLevel" and not other.get("add_prefix_space") for other in others)
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or t["content"].split() != [t["content"]]
                    for t in parts.get("added_tokens", [])))


def _counter(definition: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the tokens of each text of an Arrow column."""
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(definition)
    encoder.no_truncation()
    encoder.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [len(encoder.encode(t, add_special_tokens=False)) for t in texts]

    if not takes_words_alone(definition):
        return lambda texts: np.array(encoded(texts.to_pylist()), np.int64)
    known: dict[int, int] = {}

    def count(texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        codes, at, word_of = np.unique(words.code, return_index=True, return_inverse=True)
        if len(known) > WORDS_HELD:
            known.clear()
        new = [(code, i) for code, i in zip(codes.tolist(), at.tolist()) if code not in known]
        known.update(zip([code for code, _ in new], encoded([words.word(i).decode() for _, i in new])))
        per_word = np.array([known[code] for code in codes.tolist()], np.int64)
        return np.diff(np.concatenate([[0], np.cumsum(per_word[word_of])])[words.first])

    return count


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; null counts as empty.

    ``tokenizer`` is a definition in the JSON format of the tokenizers library, ``cache`` a folder
    that all machines share; it is made when absent. Begin, end and padding tokens are not
    counted and nothing is cut off. Every run adds a folder of its own, so runs at the same time do not disturb each
    other; they may store a count twice, which changes no result. A column called ``into`` is replaced, all others stay.
    Within a task two words are confused if their 64-bit hashes agree.
    """
    spark = documents.sparkSession
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    definition = spark.sparkContext.broadcast(tokenizer)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(definition.value)
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.RecordBatch.from_arrays([chunk.column("digest"), pa.array(count(chunk.column("text")))], ["digest", "n_tokens"])

    known = _stored(spark, cache).where(F.col("tokenizer") == version)
    texts = documents.select(digest.alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    missing = texts.join(known, "digest", "left_anti").dropDuplicates(["digest"])
    missing.mapInArrow(encode, "digest binary, n_tokens bigint").select(
        F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.parquet(f"{cache}/run-{uuid.uuid4().hex}")

    counts = _stored(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias(into))
    kept, key = documents.drop(into), f"digest_{uuid.uuid4().hex}"
    return kept.withColumn(key, digest).join(counts.withColumnRenamed("digest", key), key, "left").drop(key)
