"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so each batch of deltas is tokenized and aggregated independently, then added to the
previous totals. The cost scales with the batch size and the number of groups, not with the corpus size.

Every row is counted, including duplicates. A null source or language forms its own group, and a null text
counts as a document with zero tokens. Texts are never truncated, and special token strings are encoded as
ordinary text. All other columns are ignored, regardless of their names.
"""

import base64
import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exists,
    lit,
    octet_length,
)

from lapforge.folders import list_completed_writes, write_marked

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

# Pre-tokenization regex for GPT-2 style byte-level BPE, which a ranks file doesn't include.
# Whitespace is matched in blocks of 1000 first. The splits are the same, but long runs can't overflow the regex stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1000})*\s+(?!\S)|\s+"""
_LAYOUT = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} long" for name in MEASURES)]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``.tiktoken`` ranks, a Hugging Face tokenizers ``.json``, or a SentencePiece ``.model``."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Only the submitting machine needs it, because its content is broadcast."""
        if Path(path).suffix not in (".tiktoken", ".json", ".model"):
            raise ValueError(f"{path} is no tokenizer file of a known kind.")
        return cls(Path(path).name, Path(path).read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, which keep counts from different vocabularies separate."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encoder(self) -> Callable[[str], Sequence[int]]:
        """Build the encode function, importing only the library that this file format requires."""
        if self.file_name.endswith(".tiktoken"):
            import tiktoken

            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self.content.splitlines())
            }
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            return encoding.encode_ordinary
        if self.file_name.endswith(".json"):
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda text: tokenizer.encode(text, add_special_tokens=False)
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode


def insert_deltas(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one delta (grouping key and measures) for each inserted row of source, lang and text."""
    text = coalesce("text", lit(""))
    return docs.select(
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer"),
        lit(1).alias("n_docs"),
        octet_length(text).alias("n_bytes"),
        _token_count(docs.sparkSession, vocabulary, text).alias("n_tokens"),
    )


def delete_deltas(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return negated deltas for deleted rows, which must have the same values as when they were inserted."""
    return insert_deltas(docs, vocabulary).withColumns(
        {name: -col(name) for name in MEASURES}
    )


def update_deltas(
    before: DataFrame, after: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the delete and insert deltas for rows whose text, source or language has changed."""
    return delete_deltas(before, vocabulary).unionByName(
        insert_deltas(after, vocabulary)
    )


class _Commit(NamedTuple):
    number: int
    batch: str
    folder: str


@dataclass(frozen=True)
class TokenLedger:
    """Token totals stored in a shared folder. Concurrent writers are not supported.

    Each commit writes the updated totals to a new folder whose name identifies the batch. The completion
    marker commits both atomically, so a batch is applied exactly once even if it is retried.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return the totals per group as of the latest commit, omitting groups whose measures are all 0."""
        return self._totals_after(self._commits())

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply signed deltas to the totals and return True, or return False if the batch is already committed.

        Deltas are commutative, so a delete may arrive before its insert and make a total temporarily negative.
        """
        commits = self._commits()
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if any(commit.batch == batch_hash for commit in commits):
            return False
        inputs = (
            df.select(*GROUP, *MEASURES)
            for df in (self._totals_after(commits), *deltas)
        )
        totals = (
            reduce(DataFrame.union, inputs)
            .groupBy(*GROUP)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
        )
        nonzero_totals = totals.where(
            exists(array(*MEASURES), lambda measure: measure != 0)
        )
        write_marked(
            nonzero_totals,
            f"{self.folder}/{len(commits):08}-{batch_hash}-{uuid.uuid4().hex}",
        )
        return True

    def _commits(self) -> list[_Commit]:
        parsed_names = (
            (name, name.split("-"))
            for name in list_completed_writes(self.spark, self.folder)
        )
        return sorted(
            _Commit(int(number), batch_hash, f"{self.folder}/{name}")
            for name, (number, batch_hash, _) in parsed_names
        )

    def _totals_after(self, commits: list[_Commit]) -> DataFrame:
        if [commit.number for commit in commits] != list(range(len(commits))):
            raise RuntimeError(
                f"{self.folder} has lost a commit or has had two writers at once."
            )
        return self.spark.read.schema(_LAYOUT).parquet(
            *(commit.folder for commit in commits[-1:])
        )


def _token_count(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    file_name = vocabulary.file_name
    broadcast_content = spark.sparkContext.broadcast(vocabulary.content)

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = Vocabulary(file_name, broadcast_content.value).encoder()
        for texts in batches:
            yield pa.array([len(encode(text.as_py())) for text in texts], pa.int64())

    return token_count(text)
