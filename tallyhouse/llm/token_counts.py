"""Token counts of texts, with a cache of the texts already counted."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.statistics import WHITE_SPACE

#: Words whose token count a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


class TextTokenizer:
    """A public tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece.

    ``separate_words`` says that white space ends a token and is dropped, so that
    a text has as many tokens as its words have one by one. A task then encodes
    each different word once.
    """

    def __init__(self, path: str, separate_words: bool = False) -> None:
        with open(path, "rb") as file:
            self.content = file.read()
        self.kind = os.path.splitext(path)[1]
        if self.kind not in (".json", ".model"):
            raise ValueError(f"unknown kind of tokenizer file: {path}")
        self.separate_words = separate_words
        self.version = hashlib.sha256(self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """The text as far as it matters for the count."""
        content = F.coalesce(text, F.lit(""))
        return F.regexp_replace(content, WHITE_SPACE, " ") if self.separate_words else content

    def counter(self) -> Callable[[str], int]:
        """A function that counts the tokens of one text."""
        if self.kind == ".model":
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(pieces.encode(text))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.separate_words:
            return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
        known: dict[bytes, int] = {}

        def count(text: str) -> int:
            words = text.encode().split()
            if new := [word for word in set(words) if word not in known]:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                    new = list(set(words))
                found = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
                known.update(zip(new, map(len, found), strict=True))
            return sum(map(known.__getitem__, words))

        return count


class TokenCountCache:
    """Counts by digest of the normalised text and of the tokenizer file, in a Parquet table.

    ``path`` is a folder that all machines share; it need not exist yet. Each
    call encodes only texts that the table lacks, each different one once, and
    appends their counts. Two loads at the same time may both append a text;
    readers take one of the equal counts.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: TextTokenizer) -> None:
        self.spark, self.path, self.tokenizer = spark, path, tokenizer

    def _stored(self) -> DataFrame:
        schema = "digest binary, n_tokens long, version string"
        try:
            table = self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            table = self.spark.createDataFrame([], schema)
        return table.filter(F.col("version") == self.tokenizer.version).drop("version")

    def add_counts(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``, which replace columns so named.

        A null or empty text has 0 of both. Repeated rows and keys are all kept.
        """
        digest = F.unhex(F.sha2(self.tokenizer.normalised(F.col(text)), 256))
        rows = docs.select(F.col(key).alias("key"), digest.alias("digest"), F.col(text).alias("text"))
        new = (rows.groupBy("digest").agg(F.min("key").alias("key"))
               .join(self._stored(), "digest", "left_anti"))
        chosen = rows.alias("r").join(new.alias("n"), F.col("r.key").eqNullSafe(F.col("n.key"))
                                      & (F.col("r.digest") == F.col("n.digest")), "left_semi")
        tokenizer = self.tokenizer

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count_one = tokenizer.counter()
            for batch in batches:
                counts = [count_one(x.as_py() or "") for x in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

        (chosen.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")
         .withColumn("version", F.lit(tokenizer.version)).write.mode("append").parquet(self.path))
        counts = self._stored().groupBy(F.col("digest").alias("__digest")).agg(
            F.max("n_tokens").alias("__n_tokens"))
        return (docs.withColumn("__digest", digest).withColumn(
                    "n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
                .join(counts, "__digest", "left").withColumn("n_tokens", F.col("__n_tokens"))
                .drop("__digest", "__n_tokens"))
