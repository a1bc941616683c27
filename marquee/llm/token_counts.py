"""Token counts of texts, as a tokenizer file gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.store import table

LIMIT = 512
#: A byte-level tokenizer never joins a character with white space after it,
#: so texts can be split before every run of white space.
PIECE = re.compile(r"\s*\S+|\s+")
BATCH_BYTES = 1 << 18
#: Characters of pieces whose counts are remembered per task.
REMEMBERED = 1 << 23


class PieceCounts(dict):
    """Token counts of pieces of text, encoded in batches of equal bytes."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.characters = tokenizer, 0

    def learn(self, pieces: set[str]) -> None:
        """Encode these pieces in batches of BATCH_BYTES or a little more, all alike."""
        sizes = [len(piece.encode("utf-8", "replace")) for piece in pieces]
        share = sum(sizes) / max(1, sum(sizes) // BATCH_BYTES)
        batch, filled = [], 0
        for piece, size in zip(pieces, sizes):
            batch.append(piece)
            filled += size
            if filled >= share:
                self._encode(batch)
                batch, filled = [], 0
        if batch:
            self._encode(batch)

    def _encode(self, batch: list[str]) -> None:
        for piece, found in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            self[piece] = len(found)
            self.characters += len(piece)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text.  New pieces wait until those of several texts
        fill a batch, or until one long text has filled it alone."""
        totals = np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, str]] = []
        size = 0
        for number, text in enumerate(texts):
            pieces = PIECE.findall(text)
            new = [p for p in pieces if p not in self]
            totals[number] = sum(map(self.get, pieces, repeat(0)))
            waiting += zip(repeat(number), new)
            size += sum(map(len, new))
            if size >= BATCH_BYTES or number == len(texts) - 1:
                self.learn({piece for _, piece in waiting})
                for owner, piece in waiting:
                    totals[owner] += self[piece]
                waiting, size = [], 0
                if self.characters > REMEMBERED:
                    self.clear()
                    self.characters = 0
        return totals


def count_tokens(documents: DataFrame, tokenizer_file: str, keep: list[str]) -> DataFrame:
    """The columns of keep, and n_tokens of the whole text.

    tokenizer_file is a byte-level .json file of the tokenizers library that
    every executor can read.  No begin or end tokens are added; the strings of
    special tokens inside a text count as these tokens.  NULL counts as empty.
    """
    columns = [c for c in documents.columns if c in keep]
    schema = documents.select(*columns).schema.add("n_tokens", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counts = PieceCounts(tokenizer)
        for batch in batches:
            tokens = counts.count([t or "" for t in batch.column("_text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(tokens)], [*columns, "n_tokens"])

    return documents.select(*columns, F.col("text").alias("_text")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds LIMIT tokens.
    The tokenizer folder defaults to TOKENIZER_DIR."""
    file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = table(spark, folder, "documents").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    )
    return count_tokens(documents, file, ["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > LIMIT)
